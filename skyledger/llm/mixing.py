"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source's target gives each of its documents an expected number of copies, such as 1.4. Rounding
each fraction independently would miss the target by a sum of random errors. The pivotal method
(Deville and Tillé, 1998) rounds fractions in pairs instead: mass moves from one to the other until
one is 0 or 1, in a random direction that preserves both expectations. Mass is measured in words, so
every step preserves the source's total, and only the final fraction has to be rounded on its own.

The steps run as a tree aggregation. Small groups of documents are processed in parallel, and each
passes its one residual fraction up to the next level.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import pack_row, unpack_row, word_count
from skyledger.operators.joins import Lookup, join_lookup
from skyledger.operators.ranking import with_row_position
from skyledger.workspace import measured_snapshot, checkpoint_dataframe

# Approximate number of fractions combined in each node of the aggregation tree.
FAN_IN = 128


def cyclic_source_weights(weights: Sequence[float]) -> Column:
    """Build a :func:`plan_mix` weight that cycles through ``weights`` in source name order."""
    return F.lit(list(weights))[(F.col("source_rank") % len(weights)).cast("int")]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row of ``docs`` (``doc_id``, ``source``, ``text``).

    ``budget`` times the corpus word count is allocated to the sources in proportion to ``weight``,
    an expression over ``source`` and ``source_rank`` (zero-based, in code point order, nulls last).
    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed
    to the other sources by weight.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``mix_key`` (the join key for :func:`apply_mix`) for each row. A source misses its target by at
    most half of one document. The plan depends only on the rows and the seed.

    Null is treated as a regular source. A source with a null or non-positive weight is not sampled.
    A text that is null or has no words gets size 0 and no copies. Rows with the same source and id
    (or text, if the id is null) count as one document and get the same number of copies. Empty
    input yields an empty plan.
    """
    rows = checkpoint_dataframe(
        docs.select(
            "doc_id",
            F.struct("source").alias("origin"),
            word_count("text").alias("size"),
            _document_key().alias("mix_key"),
        )
    )
    sources, metrics = measured_snapshot(
        _compute_source_weights(rows, weight), rows=F.max("num_rows")
    )
    targets = Lookup(_with_targets(sources, budget, max_copies), ["origin"])
    documents = (
        rows.groupBy("origin", "mix_key")
        .agg(F.sum("size").alias("size"))
        .filter("size > 0")
    )
    rounded_up = _apply_pivotal_sampling(
        targets.join(documents, "inner"), metrics["rows"] or 0, seed
    )
    joined = join_lookup(targets.join(rows, "inner"), rounded_up, ["origin", "mix_key"])
    return joined.selectExpr(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "int(if(size = 0, 0, floor(rate) + coalesce(extra, 0))) AS copies",
        "mix_key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from :func:`plan_mix`."""
    copies = plan.filter("copies > 0").selectExpr(
        "struct(source) AS origin", "mix_key", "copies"
    )
    keyed = pack_row(docs, origin=F.struct("source"), mix_key=_document_key())
    sampled = join_lookup(keyed, copies.distinct(), ["origin", "mix_key"], "inner")
    return unpack_row(sampled.select("row", F.expr("explode(sequence(1, copies))")))


def _document_key() -> Column:
    """Return the hash key that identifies a document within its source."""
    return F.expr("if(doc_id IS NULL, xxhash64(text), xxhash64(doc_id))")


def _compute_source_weights(rows: DataFrame, weight: Column) -> DataFrame:
    sizes = rows.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("num_rows")
    )
    ranked = with_row_position(
        sizes.select("*", "origin.source"), [], [F.asc_nulls_last("source")]
    )
    return ranked.withColumnRenamed("rows_before", "source_rank").select(
        "origin",
        "source_size",
        "num_rows",
        F.greatest(weight.cast("double"), F.lit(0.0)).alias("weight"),
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` and ``rate``, the expected number of copies per document.

    Uses water-filling: raise the level (words per unit of weight) until no more sources hit their
    cap.
    """
    cap = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_words, uncapped_weight = sources.agg(
            budget * F.sum("source_size")
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            # Sum as decimals so the result does not depend on row order.
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))).cast(
                "double"
            ),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= level:
            break
        level = remaining_words / uncapped_weight
    return sources.withColumn(
        "target", F.least(F.col("weight") * level, cap)
    ).withColumn("rate", F.expr("coalesce(try_divide(target, source_size), 0D)"))


def _apply_pivotal_sampling(
    documents: DataFrame, max_source_rows: int, seed: int
) -> DataFrame:
    """Return the documents whose fractional copy is rounded up, with ``extra`` = 1."""
    random_key = F.xxhash64(F.lit(seed), "mix_key")
    fractions = documents.filter("rate % 1 > 0").select(
        "origin",
        F.pmod(random_key, F.ceil(F.col("num_rows") / FAN_IN)).alias("node"),
        F.struct(
            random_key.alias("lot"),
            "mix_key",
            "size",
            F.expr("size * (rate % 1)").alias("mass"),
        ).alias("fraction"),
    )
    selected = []
    while True:
        result = _run_pivotal_steps(
            F.sort_array(F.collect_list("fraction")), level=len(selected)
        )
        nodes = checkpoint_dataframe(
            fractions.groupBy("origin", "node").agg(result.alias("duels"))
        )
        selected.append(
            nodes.select("origin", F.explode("duels.winners").alias("mix_key"))
        )
        fractions = nodes.selectExpr(
            "origin", f"node div {FAN_IN} AS node", "duels.fraction"
        )
        if FAN_IN ** len(selected) >= max_source_rows:
            break
    rounded_up_residuals = fractions.filter("2 * fraction.mass >= fraction.size")
    residual_keys = rounded_up_residuals.select("origin", "fraction.mix_key")
    return reduce(DataFrame.union, selected, residual_keys).withColumn(
        "extra", F.lit(1)
    )


def _run_pivotal_steps(fractions: Column, level: int) -> Column:
    """Reduce a node's fractions to the selected keys (``winners``) and a residual ``fraction``."""

    def make_state(selected_keys: Column, residual: Column) -> Column:
        return F.struct(selected_keys.alias("winners"), residual.alias("fraction"))

    def pivotal_step(acc: Column, current: Column) -> Column:
        residual = acc.fraction
        total = residual.mass + current.mass
        gain = F.least(residual["size"] - residual.mass, current.mass)
        loss = F.least(residual.mass, current["size"] - current.mass)
        draw = F.pmod(F.xxhash64(current.lot, F.lit(level)), 2**53) / 2**53

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            excess = total - receiver["size"]
            keys = F.array_append(acc.winners, receiver.mix_key)
            return F.when(
                excess >= 0, make_state(keys, donor.withField("mass", excess))
            ).otherwise(make_state(acc.winners, receiver.withField("mass", total)))

        residual_gains = draw * (gain + loss) < loss
        return F.when(residual_gains, transfer_mass(residual, current)).otherwise(
            transfer_mass(current, residual)
        )

    initial_state = make_state(F.array().cast("array<long>"), F.get(fractions, 0))
    return F.aggregate(
        F.slice(fractions, 2, F.size(fractions)), initial_state, pivotal_step
    )
