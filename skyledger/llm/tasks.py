"""Helpers for running vectorised Python in Spark tasks with bounded memory."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

import skyledger
from skyledger.llm.arrays import (
    slice_by_weight,
    from_binary_array,
    find_run_starts,
    to_binary_array,
)
from skyledger.sources.files import Folder
from skyledger.workspace import get_checkpoint_dir

# Approximate amount of text a task processes at a time. Longer documents are not split.
SLICE_BYTES = 4 * 1024 * 1024

# Maximum number of shuffle partitions. Beyond this, a task processes several destinations in turn.
MAX_DELIVERY_TASKS = 100_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_contexts = WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Make this package importable on the session's Python workers, where it may not be installed."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    package_dir = Path(skyledger.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_path in sorted(package_dir.rglob("*.py")):
            archive.write(source_path, source_path.relative_to(package_dir.parent))
    folder = Folder(spark, get_checkpoint_dir(spark))
    zip_name = f"skyledger-{uuid.uuid4().hex}.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    context.addPyFile(f"{folder.uri}/{zip_name}")
    _shipped_contexts.add(context)


def iter_text_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield row slices that each cover about ``SLICE_BYTES`` of the given text columns."""
    row_bytes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1 for texts in columns
    )
    for row_slice in slice_by_weight(row_bytes, SLICE_BYTES):
        yield row_slice
        # Workers are reused across tasks and would otherwise retain all the memory they allocated.
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to bounded text slices, treating null as empty."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield kernel(texts[row_slice].fill_null(""))

    ship_package_to_executors(spark)
    return F.arrow_udf(apply_kernel, returns)


class PackedShuffleLayout:
    """A layout for shuffling many small entries as one row per ``destination``.

    Shuffles have per-row and per-value overhead. When every word in a corpus produces an entry,
    packing them into one binary value per column takes far less time and space than separate rows.
    """

    def __init__(self, dtypes: Mapping[str, type]):
        self.dtypes = dtypes
        self.schema = ", ".join(
            ["destination int", *[f"{name} binary" for name in dtypes]]
        )

    def pack(self, destinations: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack entries into one row per destination, preserving their order within each row."""
        min_dtype = np.min_scalar_type(destinations.max(initial=0))
        order = np.argsort(destinations.astype(min_dtype), kind="stable")
        starts = find_run_starts(destinations[order])
        offsets = np.append(starts, len(order))
        packed = {
            name: to_binary_array(values.astype(dtype, copy=False)[order], offsets)
            for (name, dtype), values in zip(self.dtypes.items(), columns, strict=True)
        }
        unique_destinations = destinations[order[starts]].astype(np.int32)
        return pa.record_batch({"destination": unique_destinations, **packed})

    def unpack(self, packed: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Unpack all rows into one flat array per column, treating null values as empty."""
        packed = pa.table(packed)
        return [
            from_binary_array(packed[name].fill_null(b"").combine_chunks(), dtype)[0]
            for name, dtype in self.dtypes.items()
        ]


def group_by_destination(packed: DataFrame, num_destinations: int) -> GroupedData:
    """Group packed rows by destination, spreading the destinations evenly across partitions."""
    num_partitions = min(num_destinations, MAX_DELIVERY_TASKS)
    return packed.repartitionById(num_partitions, "destination").groupBy("destination")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query built and run in this context as soon as it finishes.

    Spark would otherwise keep them until a later garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
