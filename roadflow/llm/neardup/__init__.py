"""Near-duplicate detection using SimHash fingerprints, BK-tree search and connected components."""
