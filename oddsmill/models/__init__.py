"""Models built on the warehouse: clustering, ratings, price calibration and forecasting."""
