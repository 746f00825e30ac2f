"""Checkpoints and scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        # Spark reads this setting only at start-up, so apply later changes explicitly.
        if (
            current_dir is None
            or f"{urlparse(configured_dir).path.rstrip('/')}/" not in current_dir
        ):
            context.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def measured_snapshot(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute aggregate metrics over all its rows in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        checkpoint_dataframe(df.observe(observation, *metric_columns)),
        observation.get,
    )


def drop_size_estimate(df: DataFrame) -> DataFrame:
    """Return the same rows without the planner's size estimate. Data stays in the executor JVMs.

    A checkpoint keeps its plan's estimate, and a join multiplies the estimates of its inputs. In
    iterative self-joins the number of digits grows exponentially, until planning dominates runtime.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )
