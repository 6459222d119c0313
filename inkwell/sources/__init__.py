"""Readers, manifests, keyword lists, feed parsing and the article store."""
