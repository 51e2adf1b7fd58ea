"""Build category and product tables from captured shop pages and API responses with Spark."""

__version__ = "0.1.0"
