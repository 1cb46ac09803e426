"""Data sources and sinks: input tables, feed files and the warehouse."""
