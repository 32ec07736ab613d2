"""Connected components of a link table, as a fixed number of joins per pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import settle


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every node that has a link.

    ``links`` has two long columns, ``node`` and ``other``, in any direction and
    with repeats; rows with a null end are ignored. Returns (node, component);
    nodes without links are left out.

    Every pass first hangs each node's larger neighbours on its smallest
    neighbour, then hangs each node and its smaller neighbours on the smallest of
    them. The number of passes grows with the logarithm of the longest chain.
    Neighbourhoods are only ever reduced to their minimum, which Spark combines
    before the shuffle, so a node with very many links is no hot group.
    """
    links = settle(
        links.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    )
    before = _signature(links)
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "node"))
        hung = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        lowest = hung.groupBy("node").agg(F.min("other").alias("low"))
        links = settle(
            hung.join(lowest, "node")
            .select(F.explode(F.array(F.struct("node", F.col("low").alias("other")), F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("link"))
            .select("link.*")
            .where("node <> other")
            .distinct()
        )
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("other").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select("node", F.col("other").alias("component")).unionByName(roots)
