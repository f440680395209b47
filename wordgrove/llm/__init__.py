"""Prepare language model training data from a raw document corpus.

Covers filtering (``quality``, ``toxicity``), deduplication (``jaccard``, ``suffix_dedup``,
``chunk_dedup``), redaction (``pii``), search (``neighbours``) and layout (``sentence_pieces``,
``packing``, ``sharding``). The rest of the library does not depend on this package.
"""
