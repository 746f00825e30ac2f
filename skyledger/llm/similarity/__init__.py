"""An exact self-join of documents on the Jaccard similarity of their word shingles.

``join`` is the public API. ``shingles`` builds the shingle sets and their size bands,
``neighbourhoods`` partitions each band into groups such that no matching pair spans two groups, and
``tiles`` compares the sets within each group.
"""
