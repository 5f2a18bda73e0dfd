"""Readers with declared schemas for the system's tables, streams and stored state."""
