"""Preprocessing steps that are fitted on training data and applied to any DataFrame with the same columns."""
