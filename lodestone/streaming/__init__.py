"""Structured Streaming flows: metric routing, outbox, running counts, SSN routing and CDC."""
