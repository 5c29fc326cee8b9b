"""Summary tables for exploratory charts of customers, spend, purchase timing and retention."""
