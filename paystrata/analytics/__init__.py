"""Marts and reports built on silver payments, in addition to the two gold marts."""
