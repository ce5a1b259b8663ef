"""Batch scoring, auditing and explainability for the models stored in the `model_nodes` table."""
