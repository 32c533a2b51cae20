"""Operators that turn collected text into training data for language models."""
