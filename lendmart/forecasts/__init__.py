"""Spark ML models trained on loan balances: forecasts, estimates, segments and risk scores."""
