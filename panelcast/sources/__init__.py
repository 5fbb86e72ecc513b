"""Data sources and sinks: explicit schemas, feeds, CSV exports and stored tables."""
