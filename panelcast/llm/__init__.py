"""Operators that prepare text, chats and embeddings for training language models.

Nothing else in the library depends on this package.
"""
