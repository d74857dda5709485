"""Operators that prepare large text corpora and embeddings for training language models."""
