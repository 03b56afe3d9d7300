"""Feature preparation, regression training and risk scoring as PySpark jobs."""

__version__ = "0.1.0"
