"""Spark ML models for monthly return forecasting, sector imputation and peer clustering."""
