"""Text preprocessing for LLM training: cleaning, deduplication, formatting and tokenization.

Each operator takes and returns DataFrames. ``queries`` applies them to the tables in a data directory, and
``stages`` wraps five of them as corpus pipeline stages. Nothing else in the library depends on this package.
"""
