"""Player performance analysis for 5v5 team games on Apache Spark."""

__version__ = "0.1.0"
