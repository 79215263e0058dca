"""Operators for building training corpora: quality, duplicates, mixing, packing and scoring."""
