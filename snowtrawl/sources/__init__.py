"""Data sources and sinks: landing zone files, job output, topics and databases."""
