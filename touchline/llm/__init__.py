"""Text preprocessing for language model training: filtering, deduplication, scrubbing, tokenization and packing.

Each module implements one DataFrame operator. :mod:`touchline.llm.jobs` applies them to the input tables.
Nothing else in the library depends on this package.
"""
