"""Helpers for inspecting Spark physical plans and execution metrics."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df):
    """Execute ``df`` and return the number of rows written by each shuffle."""

    def get_shuffle_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_shuffle_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_shuffle_counts(node.plan())
        children = node.children()
        counts = [
            count
            for n in range(children.size())
            for count in get_shuffle_counts(children.apply(n))
        ]
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        return counts

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return get_shuffle_counts(execution.executedPlan())


def get_largest_task_share(df):
    """Return the fraction of rows produced by the largest task in the final stage."""
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)
