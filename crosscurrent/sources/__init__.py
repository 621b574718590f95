"""Data sources and sinks: the API, the raw archive, input tables and published tables."""
