"""An n-gram language model, stored as a sharded Elias-Fano trie.

``training`` builds a ``model`` and ``scoring`` applies it. ``grams`` extracts n-grams and routes
them to shards, ``trie`` defines the shard file format, and ``elias_fano`` implements its encoding.
``exchange`` performs shuffle-based n-gram lookups for large models.
"""
