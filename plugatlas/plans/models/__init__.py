"""Models for missing-value imputation, site clustering and forecasting."""
