"""Pre-filter rows against a large key set without shuffling them.

The keys are hashed into a blocked Bloom filter, which takes a few bytes per key and is small
enough to broadcast. Each key maps to one block (a row of the filter table) and sets one bit in
each of that block's words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.workspace import checkpoint_dataframe

# This load gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32

# Caps the broadcast bit array at 64 MiB. Beyond that, the false positive rate increases.
MAX_BLOCKS = 2**20

_BITS = {
    f"_word{word}": f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))"
    for word in range(8)
}


def split_by_key_filter(
    rows: DataFrame, keys: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``keys``.

    The columns of ``keys`` must have the same names and types in ``rows``.
    """
    key_hash = F.xxhash64(*keys.columns)
    num_blocks = min(num_keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    hash_cols = {"_block": F.pmod(key_hash, num_blocks), "_bits": F.xxhash64(key_hash)}
    word_aggs = [F.expr(f"bit_or({mask}) AS {word}") for word, mask in _BITS.items()]
    bloom_filter = checkpoint_dataframe(
        keys.withColumns(hash_cols).groupBy("_block").agg(*word_aggs)
    )
    has_all_bits = F.expr(
        " AND ".join(f"({word} & {mask}) != 0" for word, mask in _BITS.items())
    )
    might_match = has_all_bits.eqNullSafe(True)
    joined = rows.withColumns(hash_cols).join(
        F.broadcast(bloom_filter), "_block", "left"
    )
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)
