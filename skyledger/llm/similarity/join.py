"""Near-duplicate detection: pairs and clusters of documents by n-gram Jaccard similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import pack_row, unpack_row
from skyledger.llm.similarity import tiles
from skyledger.llm.similarity.neighbourhoods import (
    find_candidate_groups,
    assign_size_bands,
)
from skyledger.llm.similarity.shingles import SimilarityConfig
from skyledger.llm.tasks import ship_package_to_executors
from skyledger.operators.components import connected_components
from skyledger.operators.joins import Lookup, join_lookup
from skyledger.workspace import measured_snapshot, checkpoint_dataframe

SHINGLES_PER_BLOCK = 250_000

# Each set counts as at least this fraction of a block's capacity, and at most half of it.
_MIN_BLOCK_FRACTION = 1 / 1024

_ALL_BLOCKS_SQL = "sequence(0L, blocks - 1)"
# The block itself, plus its parent and children in a binary tree.
_ADJACENT_BLOCKS_SQL = """filter(
    array_distinct(array(block, block div 2, 2 * block, 2 * block + 1)), other -> other < blocks)"""


class JaccardJoin:
    """Exact similarity self-join on a table with ``doc_id`` and ``text`` columns.

    Each text is converted to a set of distinct word shingles, with ASCII letters lowercased; a text
    with too few words yields one shingle. Shingles are compared by their 64-bit hashes. Null texts
    and texts without words never match, not even each other. Documents with identical sets are
    exact duplicates: the smallest ID is their representative, and only representatives are compared.

    Each ID must map to one text, and duplicate rows count as one document. Rows with a null ID
    produce no matches. Empty input gives empty results.

    The constructor scans the corpus twice to find candidate sets. The result methods then compare
    only those candidates.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        shingles_per_block: int = SHINGLES_PER_BLOCK,
    ):
        self.similarity = similarity
        self.shingles_per_block = shingles_per_block
        ship_package_to_executors(docs.sparkSession)
        docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        # Reading the keys from a snapshot also ensures that a retried task produces the same slices.
        keys, metrics = measured_snapshot(
            assign_size_bands(docs, similarity), keys=F.sum(F.size("keys"))
        )
        band_entries = checkpoint_dataframe(keys.drop("keys"))
        self._rows = band_entries.filter("is_home")
        candidate_groups = find_candidate_groups(
            keys, metrics["keys"] or 0, band_entries
        )
        representatives = band_entries.groupBy("ticket", "digest", "size").agg(
            F.min("doc_id").alias("doc_id")
        )
        members = representatives.filter("doc_id IS NOT NULL").join(
            candidate_groups, "ticket"
        )
        members = checkpoint_dataframe(
            members.select("neighbourhood", "doc_id", "size")
        )
        with_blocks = (
            self._dealt(members, "neighbourhood").filter("members > 1").drop("members")
        )
        self._members, self._most = measured_snapshot(
            with_blocks, blocks=F.max("blocks")
        )
        member_ids = self._members.select("doc_id").distinct()
        candidate_docs = join_lookup(docs, member_ids, ["doc_id"], "left_semi")
        self._texts = checkpoint_dataframe(
            candidate_docs.groupBy("doc_id").agg(F.max("text").alias("text"))
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative_id`` for each input row."""
        duplicate_groups = (
            self._rows.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("num_rows"))
            .filter("num_rows > 1")
        )
        return join_lookup(self._rows, duplicate_groups, ["digest"]).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(first_id, doc_id) AS representative_id",
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives: ``doc_id1`` < ``doc_id2`` and ``jaccard``.

        Output is quadratic in the size of a near-duplicate group; :meth:`classes` avoids that cost.
        """
        similar_pairs = tiles.find_similar_pairs(
            self._with_texts(self._members), _ALL_BLOCKS_SQL, self.similarity
        )
        return similar_pairs.distinct().selectExpr(
            "doc_id1", "doc_id2", "overlap / union_size AS jaccard"
        )

    def classes(self) -> DataFrame:
        """Return :meth:`membership` plus ``component_id``, the smallest ID in each row's cluster.

        Clusters are the connected components of the similarity graph. The first pass compares each
        block with a few others, which merges near-duplicate groups of any size. The second pass
        compares members outside a candidate group's largest cluster with all other members.
        """
        singletons = self._members.withColumn("class_id", F.col("doc_id"))
        components = connected_components(
            self._merges(singletons, _ADJACENT_BLOCKS_SQL)
        )
        # With at most two blocks, the first pass has already covered every block pair.
        if (self._most["blocks"] or 0) > 2:
            partner_blocks_sql = (
                "sequence(0L, if(is_core, outer_blocks, all_blocks) - 1)"
            )
            extra_merges = self._merges(
                self._around_cores(components), partner_blocks_sql
            )
            components = connected_components(components.union(extra_merges))
        components = components.toDF("representative_id", "component")
        return join_lookup(
            self.membership(), components, ["representative_id"]
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, representative_id) AS component_id",
            "representative_id",
        )

    def _merges(self, members: DataFrame, partner_blocks_sql: str) -> DataFrame:
        return tiles.find_class_merges(
            self._with_texts(members), partner_blocks_sql, self.similarity
        )

    def _with_texts(self, members: DataFrame) -> DataFrame:
        return join_lookup(self._texts, members, ["doc_id"], "inner")

    def _dealt(self, members: DataFrame, *group_cols: str) -> DataFrame:
        """Hash each member to a ``block``, and add its group's ``blocks`` and ``members`` counts."""
        block_fraction_sql = f"least(greatest(size / {self.shingles_per_block}, {_MIN_BLOCK_FRACTION}D), 0.5D)"
        group_counts = members.groupBy(*group_cols).agg(
            F.expr(f"ceil(sum({block_fraction_sql})) AS blocks"),
            F.count("*").alias("members"),
        )
        with_counts = join_lookup(members, group_counts, group_cols)
        return with_counts.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))

    def _around_cores(self, components: DataFrame) -> DataFrame:
        """Reassign blocks in large candidate groups, numbering the largest cluster's blocks last."""
        members = checkpoint_dataframe(
            self._members.filter("blocks > 2")
            .join(components.toDF("doc_id", "component"), "doc_id", "left")
            .selectExpr(
                "neighbourhood",
                "doc_id",
                "size",
                "coalesce(component, doc_id) AS class_id",
            )
        )
        largest_clusters = (
            members.groupBy("neighbourhood", "class_id")
            .count()
            .groupBy("neighbourhood")
            .agg(
                F.expr("max(struct(count, class_id)).class_id AS core"),
                F.expr("count(*) AS classes"),
            )
            .filter("classes > 1")
        )
        unresolved = join_lookup(members, largest_clusters, ["neighbourhood"], "inner")
        with_blocks = self._dealt(
            unresolved.withColumn("is_core", F.expr("class_id = core")),
            "neighbourhood",
            "is_core",
        )
        block_counts = with_blocks.groupBy("neighbourhood").agg(
            F.expr("max(blocks) FILTER (WHERE NOT is_core) AS outer_blocks"),
            F.expr("max(blocks) FILTER (WHERE is_core) AS core_blocks"),
        )
        return join_lookup(with_blocks, block_counts, ["neighbourhood"]).withColumns(
            {
                "block": F.expr("block + if(is_core, outer_blocks, 0)"),
                "all_blocks": F.expr("outer_blocks + core_blocks"),
            }
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each :class:`JaccardJoin` cluster.

    The schema is unchanged, and duplicate rows are kept once. Texts without words and rows with a
    null ID belong to no cluster and are all retained.
    """
    dedup_flags = (
        JaccardJoin(docs, similarity)
        .classes()
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.expr("min(component_id) < doc_id AS goes"),
            F.expr("count(*) > 1 AS is_repeated"),
        )
    )
    duplicate_lookup = Lookup(dedup_flags.filter("goes OR is_repeated"), ["doc_id"])
    packed = pack_row(docs, doc_id=F.col("doc_id").cast("long"))
    deduplicated = duplicate_lookup.join(packed, "left_anti").select("row")
    repeated_ids = duplicate_lookup.rows.filter("NOT goes")
    if not repeated_ids.isEmpty():
        rows_by_id = join_lookup(packed, repeated_ids, ["doc_id"], "left_semi").groupBy(
            "doc_id"
        )
        deduplicated = deduplicated.union(
            rows_by_id.agg(F.min_by("row", F.to_json("row"))).drop("doc_id")
        )
    return unpack_row(deduplicated)
