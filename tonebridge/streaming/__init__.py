"""Structured Streaming jobs. Each ingests every record exactly once, across redeliveries and restarts."""
