"""Portfolio, data quality and model performance reports."""
