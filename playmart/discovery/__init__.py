"""Similarity and clustering: duplicate ids, similar songs and listeners, artist communities."""
