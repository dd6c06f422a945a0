"""Fitted preprocessing, classifiers and model selection, built on ``pyspark.ml``."""
