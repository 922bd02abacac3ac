"""Daily bars and option chains on Spark: ingestion, cleaning, quality reports and volatility research."""

__version__ = "0.1.0"
