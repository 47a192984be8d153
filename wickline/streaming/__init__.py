"""Structured Streaming jobs whose output tables match a batch run over the rows accepted so far."""
