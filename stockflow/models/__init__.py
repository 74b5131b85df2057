"""Forecasting and other predictive models. Each is fitted with Spark on all SKUs, using only point-in-time data."""
