"""Operators that turn crawled pages and raw documents into training data for language models."""
