"""Order ingest, archiving and analytics for an online shop, built on Spark."""

__version__ = "0.1.0"
