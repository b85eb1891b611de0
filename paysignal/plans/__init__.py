"""Composite pipelines and runnable jobs built from the operators."""
