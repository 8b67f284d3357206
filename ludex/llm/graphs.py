"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    In each step a node takes the smallest name among its neighbours' and then
    its name's own name, so names spread over many links at once. Links and names
    stay in tables; the driver sees one sum, which stops falling at the end.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    selves = both.select("a", F.col("a").alias("b"))
    both = stored(both.unionByName(selves).distinct(), "links")
    names = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")), "names")
    total = None
    while True:
        now = names.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return names
        total = now
        near = stored(
            both.join(names, both["b"] == names["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("component")),
            "nearest-names",
        )
        further = near.select(F.col("node").alias("component"), F.col("component").alias("further"))
        names = stored(near.join(further, "component").select("node", F.col("further").alias("component")), "names")
