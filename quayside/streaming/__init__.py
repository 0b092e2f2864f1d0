"""Structured Streaming jobs over the port and weather topics."""
