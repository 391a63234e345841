"""Read-only reports on crawl state and collected data."""
