"""Lightweight models that are trained on Spark, persisted for reuse and scored with column expressions."""
