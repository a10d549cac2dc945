"""Road-sensor analytics and what-if traffic forecasting on Apache Spark."""

__version__ = "0.1.0"
