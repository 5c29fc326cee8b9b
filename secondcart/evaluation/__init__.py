"""Evaluate scores against outcomes: ranking metrics, deciles, gains and campaign value."""
