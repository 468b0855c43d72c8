"""Structured Streaming jobs over the alert log as it lands."""
