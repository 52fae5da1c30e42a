"""Retail warehouse loading, sales reporting and customer segmentation on PySpark."""

__version__ = "0.2.0"
