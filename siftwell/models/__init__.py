"""Models trained on reviews and logs. Both training and scoring use plain DataFrame operations."""
