"""Structured Streaming jobs over landed drops and drop files."""
