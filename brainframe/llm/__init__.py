"""Operators that prepare text, web pages and embeddings as language-model training data."""
