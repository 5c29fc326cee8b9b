"""Feature preprocessing and propensity model training, comparison, tuning and persistence."""
