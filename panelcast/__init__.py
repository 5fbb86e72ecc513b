"""Load game feeds, build rolling features and forecast shot counts with Apache Spark."""

__version__ = "0.1.0"
