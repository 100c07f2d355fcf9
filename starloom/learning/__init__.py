"""Machine learning models trained on warehouse data for imputation and prediction."""
