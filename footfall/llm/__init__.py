"""Text preprocessing for LLMs: archives, filtering, deduplication, data mixing and tokenization.

The rest of the library does not depend on this package.
"""
