"""Structured Streaming forms of the cleaning, dedupe, windowing and state jobs."""
