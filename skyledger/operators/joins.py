"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle, which is not the case when one of them is an aggregate. These joins do not rely on AQE.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.key_filter import split_by_key_filter
from skyledger.sources.tables import rebalance_by
from skyledger.workspace import measured_snapshot

BROADCAST_LIMIT_CONF_KEY = "spark.skyledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Target rows per salt bucket. A key is hot if it needs more than one bucket.
ROWS_PER_SLICE = 25_000
MANY_TO_MANY_ROWS_PER_SALT = 500

# Caps the size of the broadcast hot key table. Any key beyond the cap accounts for less than
# 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000

# Hot keys are detected from a sample with about this many rows per salt bucket.
_SAMPLES_PER_SALT = 50

# More salt buckets per task than this would only add replication of the other side.
_SALTS_PER_TASK = 8


class Lookup:
    """A lookup table with few rows per key, for joining to a large, skewed fact table.

    The table is materialised once and its size is estimated. ``is_small`` indicates whether it
    fits within the broadcast limit.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows, metrics = measured_snapshot(
            rows, bytes=F.sum(_estimate_row_bytes(rows)), rows=F.count("*")
        )
        self.num_rows = metrics["rows"]
        self.is_small = (metrics["bytes"] or 0) <= get_broadcast_limit(
            rows.sparkSession
        )

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Broadcast a small lookup to avoid shuffling ``facts``, else use :func:`spread_join`."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        return spread_join(facts, self.rows, self.keys, how)

    def sparse_join(
        self, facts: DataFrame, how: str = "left", gather_by: str | None = None
    ) -> DataFrame:
        """Run a ``left`` or ``left_anti`` :meth:`join` optimised for a low match rate.

        If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead.
        Only the fact rows that may match are shuffled, and then rebalanced by the ``gather_by``
        column if given. ``facts`` is scanned more than once, so it must be deterministic.
        """
        if how not in ("left", "left_anti"):
            raise ValueError(f"A sparse join cannot be a {how} join")
        if self.is_small:
            return self.join(facts, how)
        candidates, unmatched = split_by_key_filter(
            facts, self.rows.select(*self.keys), self.num_rows
        )
        joined = self.join(candidates, how)
        if gather_by is not None:
            joined = rebalance_by(joined, gather_by)
        return joined.unionByName(unmatched, allowMissingColumns=True)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``facts.join(lookup, keys, how)``, letting :class:`Lookup` choose the join strategy."""
    return Lookup(lookup, keys).join(facts, how)


def spread_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``facts.join(lookup, keys, how)`` as a shuffle join with salted hot keys.

    The fact rows of a hot key are distributed across salt buckets, and the key's lookup rows are
    replicated to every bucket.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A spread join cannot be a {how} join")
    facts, lookup, keys = _salt_join_inputs(
        facts, lookup, keys, _find_hot_keys([facts], keys, ROWS_PER_SLICE)
    )
    return facts.join(lookup.hint("merge"), keys, how).drop("_slice")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Run a salted inner join whose output can be much larger than its input.

    For each hot key, the side with more rows is split into small salt buckets and the other side
    is replicated to every bucket. The partition count is fixed at ``num_partitions`` (by default
    the session's shuffle partitions), because Spark would otherwise size the partitions based on
    the small input.
    """
    hot_keys = _find_hot_keys([left, right], keys, MANY_TO_MANY_ROWS_PER_SALT)
    left, right, keys = _salt_join_inputs(left, right, keys, hot_keys)
    num_partitions = num_partitions or get_shuffle_partitions(left.sparkSession)
    left = left.repartition(num_partitions, *keys)
    right = right.repartition(num_partitions, *keys)
    return left.join(right.hint("merge"), keys).drop("_slice")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the :class:`Lookup` broadcast limit in bytes, or -1 if auto-broadcast is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate an upper bound on the bytes that a row occupies in a hash table."""
    return F.expr(f"64L + {_field_bytes_sql(df.schema)}")


def _field_bytes_sql(schema: StructType, prefix: str = "") -> str:
    size_exprs = [str(8 * len(schema))]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        type_name = field.dataType.typeName()
        if type_name in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({name}) + 8, 0)")
        elif type_name == "struct":
            size_exprs.append(f"8 + {_field_bytes_sql(field.dataType, f'{name}.')}")
        elif type_name in ("array", "map"):
            raise TypeError(f"Cannot measure the {type_name} column {name}")
    return " + ".join(size_exprs)


def _salt_join_inputs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and the join keys, adding the ``_slice`` salt if there are hot keys."""
    keys = list(keys)
    # Hot keys are matched by hash, and equal values of different types hash differently.
    if left.select(keys).dtypes != right.select(keys).dtypes:
        raise TypeError(f"The keys {keys} must have the same types on both sides")
    hot_keys, metrics = measured_snapshot(hot_keys, count=F.count("*"))
    if not metrics["count"]:
        return left, right, keys
    left, right = (
        _with_salt(df, side, hot_keys, keys) for side, df in enumerate([left, right])
    )
    return left, right, [*keys, "_slice"]


def _find_hot_keys(
    sides: Sequence[DataFrame], keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return each hot key's hash, its salt bucket count and the ``_side`` with the most rows.

    Sampling affects only how keys are salted, not the join result.
    """
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    max_salts = _SALTS_PER_TASK * get_shuffle_partitions(sides[0].sparkSession)
    key_hashes = [
        df.select(F.xxhash64(*keys).alias("_key"), F.lit(side).alias("_side"))
        for side, df in enumerate(sides)
    ]
    counts = F.array(
        *[F.count_if(F.col("_side") == side) for side in range(len(sides))]
    )
    return (
        reduce(DataFrame.union, key_hashes)
        .sample(fraction=fraction, seed=0)
        .groupBy("_key")
        .agg(
            F.ceil(F.array_max(counts) / (fraction * rows_per_salt)).alias("_slices"),
            (F.array_position(counts, F.array_max(counts)) - 1).alias("_side"),
        )
        .filter("_slices > 1")
        .orderBy(F.desc("_slices"))
        .limit(MAX_HOT_KEYS)
        .selectExpr("_key", "_side", f"least(_slices, {max_salts}) AS _slices")
    )


def _with_salt(
    df: DataFrame, side: int, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    """Salt rows whose key is hot on this side, and replicate those hot on the other side."""
    # The salt must be deterministic across task retries, so it cannot be random. Including the
    # partition id spreads out duplicate rows, which would otherwise have the same hash.
    hash_cols = [_to_hashable(name, dtype) for name, dtype in df.dtypes]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), "_slices")
    return (
        df.withColumn("_key", F.xxhash64(*keys))
        .join(F.broadcast(hot_keys), "_key", "left")
        .fillna({"_slices": 1})
        .withColumn("_own", F.when(F.col("_side") == side, salt))
        .withColumn(
            "_slice", F.expr("explode(sequence(nvl(_own, 0), nvl(_own, _slices - 1)))")
        )
        .select(*df.columns, "_slice")
    )


def _to_hashable(name: str, dtype: str) -> Column:
    """Serialise a column to JSON if it contains a map or variant, which Spark cannot hash."""
    return (
        F.to_json(F.struct(name))
        if "map<" in dtype or "variant" in dtype
        else F.col(name)
    )
