"""Training, calibration, evaluation and persistence of win-probability models with MLlib."""
