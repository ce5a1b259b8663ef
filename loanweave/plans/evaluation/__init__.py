"""Model evaluation, calibration and threshold selection on historical out-of-fold scores."""
