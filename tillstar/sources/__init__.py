"""Data sources and sinks: input tables, CSV extracts, the raw archive and stored tables."""
