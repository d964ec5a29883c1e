"""Predict public-transport trip delays and compare the prediction models."""
