"""Table preparation and A/B experiment analytics on Apache Spark."""

__version__ = "0.1.0"
