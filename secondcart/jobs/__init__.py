"""Multi-step jobs: retraining, the full study, and history table maintenance."""
