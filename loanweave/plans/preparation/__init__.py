"""Preprocess applications into numeric model input with no missing values, fitting on the training split only."""
