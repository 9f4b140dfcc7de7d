"""Text preprocessing for LLM training: filtering, deduplication, tokenization, packing, sharding and archives.

Nothing else in the library depends on this subpackage.
"""
