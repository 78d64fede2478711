"""Connected components of a link table that may hold very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icehouse.llm.common import materialize


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; the result has
    ``node`` and ``component``, one row per node that has a link.  Rounds
    alternate between hanging the larger neighbours of each node on its
    smallest neighbour and hanging the smaller ones there too, until every
    component is a star.  No node's neighbours are gathered in one place:
    each round takes a minimum per node and joins it back, which Spark splits
    for nodes with many links.  Every round is written to the shared folder.
    """
    links = materialize(
        links.select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small"))
        .where(F.col("big") != F.col("small"))
        .distinct(),
        job,
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("small").alias("big"), F.col("big").alias("small")))
        least = both.groupBy("big").agg(F.min("small").alias("root"))
        hung = (
            both.join(least, "big")
            .where(F.col("small") > F.col("big"))
            .select(F.col("small").alias("big"), F.least("root", "big").alias("small"))
            .distinct()
        )
        least = hung.groupBy("big").agg(F.min("small").alias("root"))
        links = materialize(
            hung.join(least, "big")
            .select(F.explode(F.array(F.struct("big", F.col("root").alias("small")), F.struct(F.col("small").alias("big"), F.col("root").alias("small")))).alias("l"))
            .select("l.*")
            .where(F.col("big") != F.col("small"))
            .distinct(),
            job,
        )
        # Links only ever move to smaller nodes, so an unchanged table is a star forest.
        after = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("big", "small"))).first()
        if after == before:
            roots = links.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
            return links.select(F.col("big").alias("node"), F.col("small").alias("component")).unionByName(roots)
        before = after
