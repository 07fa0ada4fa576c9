"""Prepare model inputs, and fit, save and explain Spark ML models."""
