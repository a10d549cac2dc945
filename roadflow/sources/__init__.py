"""Readers and writers, each with an explicit schema and a documented storage layout."""
