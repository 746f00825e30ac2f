"""Spark ML models for training and inference on the observation archive."""
