"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (two id columns) but the roots themselves.

    ``root`` is the smallest id reachable.  Two steps alternate until nothing changes: every node
    passes the smallest id it sees to its larger neighbours, then to its smaller ones.  Components
    become stars in a number of rounds that grows with the logarithm of their diameter.  Only
    aggregates and joins are used, so no node's neighbours are ever gathered in one place.
    """
    a, b = links.columns[:2]
    edges = written(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                    .filter("node <> root").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        seen = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        wide = (both.join(seen, "node").filter("root > node")
                .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        wide = written(wide, "links")
        seen = wide.groupBy("node").agg(F.min("root").alias("least"))
        near = (wide.join(seen, "node")
                .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
                .filter("node <> root").distinct())
        edges = written(near, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
