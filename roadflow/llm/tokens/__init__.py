"""Tokenization: BPE encoding and decoding, token counting, and training sequence packing."""
