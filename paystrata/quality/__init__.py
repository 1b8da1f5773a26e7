"""Data quality checks and reports for each layer, from landing files to the marts."""
