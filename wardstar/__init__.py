"""A blood-product star-schema warehouse over hospital records, built on PySpark."""

__version__ = "0.1.0"
