"""A versioned, copy-on-write Parquet table that never overwrites a file.

Spark's overwrite mode deletes the old data before the new data is in place, so a job that fails
in between loses rows. Here an update is an ordinary Parquet write to a new directory, followed by
a small index file that maps each partition to its current revision::

    archive/revision=1_3f2a.../year=2016/     initial write
    archive/revision=1_3f2a.../year=2017/     superseded, left for the retention policy
    archive/revision=2_9c41.../year=2017/     written by the update
    archive/_index/0000000002.json            2016 -> 1_3f2a..., 2017 -> 2_9c41...

A small change need not rewrite a partition. It can be stored as an *addition*, a delta directory
that the caller merges on read and periodically compacts into the base data.

Commits are atomic: a run that fails before publishing its index file leaves the table unchanged.
Concurrent writers are not supported.

A long-running job deletes the revisions it wrote once they are fully superseded and a grace period
has passed. Revisions written by earlier runs are never deleted.
"""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources.files import Folder
from skyledger.sources.tables import write_partitioned
from skyledger.workspace import measured_snapshot

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Number of additions at which compaction is due.
MAX_ADDITIONS = 50

# Superseded revisions are retained for this many commits so that in-flight queries can finish.
GRACE_COMMITS = 100


class StoredTable:
    """A versioned table at ``path``, partitioned by ``year`` if ``by_year`` is set.

    A table that has never been written reads as empty.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, by_year: bool = False
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.by_year = by_year
        self._index_folder = Folder(spark, f"{self.path}/_index")
        # Maps each revision written by this instance to the last commit that referenced it.
        self._own_revisions: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._index()["number"] > 0

    def read(self, years: Iterable[int | None] | None = None) -> DataFrame:
        """Read the base data for the given years (all by default), excluding additions.

        The snapshot is unaffected by later updates and is readable for ``GRACE_COMMITS`` commits.
        """
        paths = self.current_paths(years)
        reader = self.spark.read.schema(self.schema)
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def replace(
        self,
        rows: DataFrame,
        years: Iterable[int | None] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically replace the given year partitions, or the whole table, with ``rows``.

        Each task writes one file per year it holds, so repartition by year to avoid small files.
        ``batch_id`` is recorded in the same commit, for :meth:`has_batch`. The commit also clears
        all additions, so they must already be merged into ``rows``.
        """
        index = self._index()
        revision = _next_revision_name(index)
        written = self._write(
            rows.select(*self.schema.names), f"{self.path}/{revision}"
        )
        retained = {}
        if years is not None:
            replaced = self._partitions(years)
            if unexpected := set(written) - replaced:
                raise ValueError(
                    f"Rows lie outside the years to replace: {sorted(unexpected)}"
                )
            retained = {
                name: rev
                for name, rev in index["homes"].items()
                if name not in replaced
            }
        partition_revisions = retained | dict.fromkeys(written, revision)
        self._commit(index, revision, batch_id, homes=partition_revisions, additions=[])

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` as a new addition without rewriting existing data."""
        index = self._index()
        revision = _next_revision_name(index)
        rows.select(*self.schema.names).write.parquet(f"{self.path}/{revision}")
        self._commit(
            index, revision, batch_id, additions=[*index["additions"], revision]
        )

    def additions(self) -> DataFrame:
        """Read all additions that have not been compacted yet."""
        return self.spark.read.schema(self.schema).parquet(*self.addition_paths())

    def addition_paths(self) -> list[str]:
        return [f"{self.path}/{revision}" for revision in self._index()["additions"]]

    def is_due_for_compaction(self) -> bool:
        return len(self._index()["additions"]) >= MAX_ADDITIONS

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been committed to the table."""
        return batch_id <= self._index()["batch_id"]

    def current_paths(self, years: Iterable[int | None] | None = None) -> list[str]:
        """Return the Parquet directories of the base data, excluding :meth:`addition_paths`."""
        revisions = self._index()["homes"]
        selected = (
            revisions.keys()
            if years is None
            else revisions.keys() & self._partitions(years)
        )
        return [f"{self.path}/{revisions[name]}/{name}" for name in sorted(selected)]

    def _write(self, rows: DataFrame, path: str) -> list[str]:
        if not self.by_year:
            rows.write.parquet(path)
            return [""]
        write_partitioned(rows, "year", path)
        return Folder(self.spark, path).names("year=*")

    def _partitions(self, years: Iterable[int | None]) -> set[str]:
        if not self.by_year:
            raise ValueError(f"{self.path} is not organised by year")
        return {f"year={_NULL_PARTITION if year is None else year}" for year in years}

    def _index(self) -> dict:
        defaults = {"number": 0, "batch_id": -1, "homes": {}, "additions": []}
        latest = self._index_folder.last_name("[0-9]*.json")
        return (
            defaults | json.loads(self._index_folder.read_text(latest))
            if latest
            else defaults
        )

    def _commit(
        self, index: dict, revision: str, batch_id: int | None, **updates
    ) -> None:
        index = index | updates | {"number": index["number"] + 1}
        if batch_id is not None:
            index["batch_id"] = batch_id
        self._index_folder.publish_text(
            f"{index['number']:010d}.json", json.dumps(index)
        )
        self._own_revisions[revision] = index["number"]
        self._remove_expired(index)

    def _remove_expired(self, index: dict) -> None:
        active_revisions = {*index["homes"].values(), *index["additions"]}
        for revision, last_referenced in list(self._own_revisions.items()):
            if revision in active_revisions:
                self._own_revisions[revision] = index["number"]
            elif index["number"] - last_referenced > GRACE_COMMITS:
                Folder(self.spark, self.path).remove(revision)
                del self._own_revisions[revision]


def _next_revision_name(index: dict) -> str:
    return f"revision={index['number'] + 1}_{uuid.uuid4().hex}"


def checkpoint_with_affected_years(
    changes: DataFrame,
) -> tuple[DataFrame, list[int | None]]:
    """Checkpoint ``changes`` and return it with the affected year partitions, including null."""
    changes, metrics = measured_snapshot(
        changes, years=F.collect_set("year"), undated=F.count_if(F.isnull("year"))
    )
    return changes, [*metrics["years"], *([None] if metrics["undated"] else [])]
