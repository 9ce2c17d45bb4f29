"""Rating prediction and review text mining on Apache Spark."""

__version__ = "0.1.0"
