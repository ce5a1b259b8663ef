"""Training for credit default models: standalone experiments and the job that publishes a release."""
