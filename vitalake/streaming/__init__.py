"""Change-data-capture parsing and Structured Streaming jobs."""
