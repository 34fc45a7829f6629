"""Load dated batches of retail data into a star schema and query it with PySpark."""

__version__ = "0.1.0"
