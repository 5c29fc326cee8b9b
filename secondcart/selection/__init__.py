"""Feature selection: filter methods, collinearity pruning and model-based rankings."""
