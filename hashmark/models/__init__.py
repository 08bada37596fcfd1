"""Training, tuning, persistence and inference for the cover models, using MLlib."""
