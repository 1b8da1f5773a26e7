"""Jobs that build the data layers and keep them up to date."""
