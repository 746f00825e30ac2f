"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

The two steps alternately redirect edges towards smaller node ids, preserving connectivity, until
every component is a star centred on its minimum node. The number of iterations is logarithmic in
the length of the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import ROWS_PER_SLICE, join_lookup, spread_join
from skyledger.workspace import measured_snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node.

    The minimum nodes themselves are omitted. ``edges`` has two columns, the endpoints of an
    undirected edge. There is no limit on component size or node degree.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low", "true AS moved")
    )
    while True:
        edges, metrics = measured_snapshot(
            edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved")),
            edges=F.count("*"),
            moved=F.count_if("moved"),
        )
        if not metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS component")
        edges = _small_star(
            _large_star(_salt_edges(edges, metrics["edges"]), metrics["edges"])
        )


def _salt_edges(edges: DataFrame, num_edges: int) -> DataFrame:
    """Add the salt column ``slice`` to split ``high`` nodes with too many edges for one task."""
    if num_edges <= ROWS_PER_SLICE:
        return edges.withColumn("slice", F.lit(0))
    salt_counts = edges.groupBy("high").agg(
        F.ceil(F.count("*") / ROWS_PER_SLICE).alias("slices")
    )
    joined = join_lookup(edges, salt_counts.filter("slices > 1"), ["high"]).fillna(
        {"slices": 1}
    )
    return joined.withColumn("slice", F.pmod(F.xxhash64("low"), "slices"))


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    # The join key is skewed: the root of a large component is the low endpoint of most edges.
    join = spread_join if num_edges > ROWS_PER_SLICE else DataFrame.join
    return join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high",
        "slice",
        "coalesce(smallest, low) AS low",
        "smallest IS NOT NULL AS moved",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour, per salt bucket."""
    min_neighbour = F.min("low").over(Window.partitionBy("high", "slice"))
    return edges.withColumn("smallest", min_neighbour).selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "moved OR low != smallest AS moved",
    )
