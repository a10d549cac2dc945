"""WARC 1.1 web archives with per-record Zstandard dictionary compression."""
