"""Cluster embeddings with high cosine similarity using range search over a sharded proximity graph."""
