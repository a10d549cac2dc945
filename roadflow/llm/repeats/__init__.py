"""Exact substring deduplication against earlier documents, using a distributed suffix sort."""
