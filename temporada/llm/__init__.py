"""Operators that turn crawled pages and raw text into training data for language models."""
