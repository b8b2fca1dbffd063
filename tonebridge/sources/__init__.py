"""Readers and writers. All readers use explicit schemas instead of schema inference."""
