"""Structured Streaming forms of page validation, results refresh and weather summaries."""
