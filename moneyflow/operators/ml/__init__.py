"""Scoring on ``pyspark.ml`` and DataFrames: anomaly, supervised, positive-unlabelled and sequence models."""
