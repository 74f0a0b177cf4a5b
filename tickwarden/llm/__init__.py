"""Text preprocessing for LLM training: cleaning, deduplication, formatting and sequence packing.

Nothing else in the library depends on this package.
"""
