"""Readers and writers for input tables, exchange responses, CSV directories, stages, bundles and metrics."""
