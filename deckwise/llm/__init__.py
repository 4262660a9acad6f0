"""Operators that turn a text corpus into training data for language models.

The rest of the library doesn't depend on this package.
"""
