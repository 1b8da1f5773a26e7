"""Models trained on cleaned payments. Both training and scoring run in Spark."""
