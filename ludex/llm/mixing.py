"""Mixing sources to target weights by pivotal dependent rounding, in DataFrame operations only.

Every document of a source should appear ``target / source size`` times. The
whole part is certain; the fractions are rounded together. Two fractions at a
time, probability moves from one document to the other, in a random direction
and weighed by size, until one of them is 0 or 1, so the expected words of the
pair never change. Small groups of documents are folded in this way, each
leaves one open fraction at most, and those meet in the next level of a
reduction tree. In the end one document of each source is open, so a source
misses its target by less than one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.storage import stored
from ludex.sources.tables import read_table

#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)

#: No document may count more often than this.
MOST_COPIES = 3

#: Documents that a node of the reduction tree takes, on average.
FAN_IN = 32

_WORD = r"[^\x20\x09-\x0D]+"
_OPEN = "struct<doc_id:bigint,size:bigint,weight:double,p:double>"
_DONE = "array<struct<doc_id:bigint,size:bigint,extra:int>>"


def words(text: str) -> Column:
    """Size of a document: its number of words, 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row per source with its size and target.

    The targets share the size of all sources by weight; a target stops at
    ``most`` times its source's size and the excess goes to the others. With the
    sources ordered by the level at which they stop, running sums give the level
    of those that do not. The windows hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_stop = Window.orderBy("stop", "place")
    before, rest = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    cap = F.col("source_size") * most
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("stop", cap / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
            / F.sum("weight").over(rest),
        )
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("stop"), F.struct("stop", "place", "level"))).over(everything)["level"])
        .select("source", "source_size", "documents", F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _pivot(seed: int):
    """Fold the next open document into the one carried along; one of the two is settled."""

    def settle(done: Column, who: Column, extra: int) -> Column:
        one = F.struct(who["doc_id"].alias("doc_id"), who["size"].alias("size"), F.lit(extra).alias("extra"))
        return F.concat(done, F.array(one)).cast(_DONE)

    def keep(who: Column, p: Column) -> Column:
        one = F.struct(who["doc_id"].alias("doc_id"), who["size"].alias("size"), who["weight"].alias("weight"), p.alias("p"))
        return one.cast(_OPEN)

    def step(state: Column, b: Column) -> Column:
        a, done = state["open"], state["done"]
        pa, pb = a["p"] * a["weight"], b["p"] * b["weight"]  # expected words
        ra, rb = a["weight"] - pa, b["weight"] - pb  # words left until certain
        up, down = F.least(ra, pb), F.least(pa, rb)
        chance = F.pmod(F.xxhash64(F.lit(seed), a["doc_id"], b["doc_id"], a["size"], b["size"]), F.lit(1 << 40)) / F.lit(float(1 << 40))
        result = lambda left, settled: F.struct(left.alias("open"), settled.alias("done"))
        return F.when(
            chance * (up + down) < down,
            F.when(ra <= pb, result(keep(b, (pb - ra) / b["weight"]), settle(done, a, 1)))
            .otherwise(result(keep(a, (pa + pb) / a["weight"]), settle(done, b, 0))),
        ).otherwise(
            F.when(pa <= rb, result(keep(b, (pa + pb) / b["weight"]), settle(done, a, 0)))
            .otherwise(result(keep(a, (pa - rb) / a["weight"]), settle(done, b, 1)))
        )

    return step


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies, taken``.

    A document's size is its number of words (0 for a NULL text); ``taken`` is
    ``copies * size``. The draw depends on ids, sizes and ``seed`` alone, so reruns
    agree. Rows equal in id, source and size are drawn together. An empty
    document is taken once, a source without words gets the target 0.
    """
    sizes = stored(docs.select("doc_id", "source", words("text").alias("size")), "document-sizes")
    targets = stored(source_targets(sizes, weights, most), "source-targets")
    same_source = sizes["source"].eqNullSafe(targets["source"])
    rated = sizes.join(targets, same_source).select(
        sizes["*"], "source_size", "documents", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0).alias("rate"),
    )
    whole = F.floor("rate").cast("int")
    items = stored(
        rated.where((F.col("rate") > whole) & (F.col("size") > 0))
        .groupBy("source", "documents", "doc_id", "size", (F.col("rate") - whole).alias("p"))
        .agg(F.count("*").alias("rows"))
        .select("source", "documents", F.struct("doc_id", "size", (F.col("size") * F.col("rows")).cast("double").alias("weight"), "p").cast(_OPEN).alias("open")),
        "fractions",
    )
    largest = targets.agg(F.max("documents")).first()[0] or 0
    settled, level, width = [], 0, FAN_IN
    while True:
        node = F.pmod(F.xxhash64(F.lit(seed + level), "open.doc_id", "open.size"), F.ceil(F.col("documents") / width))
        folded = (
            items.groupBy("source", "documents", node.alias("node"))
            .agg(F.sort_array(F.collect_list("open")).alias("items"))
            .select(
                "source", "documents",
                F.aggregate(
                    F.slice("items", F.lit(2), F.greatest(F.size("items"), F.lit(1))),
                    F.struct(F.col("items")[0].cast(_OPEN).alias("open"), F.array().cast(_DONE).alias("done")),
                    _pivot(seed),
                ).alias("result"),
            )
        )
        folded = stored(folded, "folded-fractions")
        settled.append(folded.select("source", F.explode("result.done").alias("one")).select("source", "one.*"))
        items = folded.select("source", "documents", "result.open")
        if width >= largest:
            break
        level, width = level + 1, width * FAN_IN
    chance = F.pmod(F.xxhash64(F.lit(seed), "open.doc_id", "open.size"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    settled.append(items.select("source", "open.doc_id", "open.size", (chance < F.col("open.p")).cast("int").alias("extra")))
    extras = reduce(DataFrame.unionByName, settled).where("extra = 1")
    drawn = (
        rated["doc_id"].eqNullSafe(extras["doc_id"])
        & (rated["size"] == extras["size"])
        & rated["source"].eqNullSafe(extras["source"])
    )
    copies = F.when(rated["size"] == 0, 1).otherwise(whole + F.coalesce("extra", F.lit(0))).alias("copies")
    return (
        rated.join(extras, drawn, "left")
        .select(rated["doc_id"], rated["source"], rated["size"], "source_size", "target", copies)
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
