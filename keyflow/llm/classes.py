"""Connected classes of linked items, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import stored


def connected_classes(links: DataFrame) -> DataFrame:
    """``node, class`` for all items in ``links`` (``a, b``); a class is named by its smallest item.

    Every item points to a smaller one of its class, at first to itself. Each
    round moves its pointer to the smallest item that its neighbours point to,
    and then on to where that one points, so that the ways covered double. Each
    round is written to the shared folder, and no class is ever gathered in one
    task.
    """
    links = links.select("a", "b").union(links.select("b", "a"))
    points = links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("class"))
    points = stored(points, "classes")
    links = stored(links.distinct(), "classes")
    while True:
        seen = links.join(points, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "class")
        own = points.select("node", "class", F.col("class").alias("before"))
        nearer = (
            seen.withColumn("before", F.lit(None).cast("long"))
            .unionByName(own)
            .groupBy("node")
            .agg(F.min("class").alias("class"), F.min("before").alias("before"))
        )
        nearer = stored(nearer, "classes")
        further = nearer.select(F.col("node").alias("class"), F.col("class").alias("next"))
        moved = stored(nearer.join(further, "class").select("node", F.col("next").alias("class"), "before"), "classes")
        points = moved.select("node", "class")
        if moved.filter("class <> before").isEmpty():
            return points
