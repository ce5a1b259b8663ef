"""Train, validate, tune, apply and explain boosted-tree models for binary classification."""
