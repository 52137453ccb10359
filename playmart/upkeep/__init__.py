"""Warehouse maintenance jobs: comparison, rematching, data erasure and file compaction."""
