"""Spark jobs for a snowball crawl of messaging channels, a video comment pipeline, and training corpora."""

__version__ = "0.1.0"
