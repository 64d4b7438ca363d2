"""Load document collections into relational tables with Spark and validate the results."""

__version__ = "0.1.0"
