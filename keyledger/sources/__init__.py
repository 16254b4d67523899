"""Readers: stored tables, landed drop files (delimited and fixed width), large CSV extracts, generators."""
