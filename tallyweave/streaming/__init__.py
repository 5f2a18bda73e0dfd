"""Structured Streaming side: the ingest stream and the speed layer built on it."""
