"""Near-duplicate vectors by NN-descent.

Vectors start with the neighbours that stand beside them in a few random orders.
Each round then joins neighbours of neighbours: everything close to the same
vector is compared, and every list keeps the closest ones. A list that is full of links is
saturated; such a vector may have any number of links, so its list grows to all
vectors that links connect it with, compared in blocks. A sample compared with
every vector audits the result, and more orders are added until enough links are found.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.graphs import components
from ludex.llm.storage import stored
from ludex.sources.tables import read_table

#: Cosine from which vectors are linked.
LINKED = 0.98

#: Neighbours in a list, and places looked ahead in a random order.
NEIGHBOURS = 16
AHEAD = 8

#: Vectors that share the signs of an order on average, signs at most, and orders added at once at most.
TOGETHER = 64
SIGNS = 40
ORDERS = 32

#: Rounds of neighbour joins at most; they end earlier when few lists change.
ROUNDS = 6

#: Vectors of a block when a saturated list is compared in full.
BLOCK = 512

#: Vectors that audit the result at first and at most, and how many of them need links for it to count.
AUDITED = 256
AUDITED_MOST = 65_536
AUDITED_LINKED = 200

#: Share of an audited vector's links to be found on average, and how often orders are added for it at most.
RECALL = 0.995
ATTEMPTS = 20

_log = logging.getLogger(__name__)

_PAIRS = "a long, b long, cosine double"


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision as rows."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _usable(vector: str) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _pairs(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(cosine)], ["a", "b", "cosine"])


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Vectors of another length are another kind: they never meet."""
    lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield int(length), batch.filter(pa.array(lengths == length))


def _centred(part: pa.RecordBatch) -> np.ndarray:
    return _matrix(part.column("vector")) - part.column("centre").flatten().to_numpy().reshape(part.num_rows, -1)


def _with_orders(rows: DataFrame, near: float) -> DataFrame:
    """``rows`` with the ``centre`` of their label, and the ``bits`` and number of ``orders`` that suit it.

    Vectors that share a direction have mostly equal signs, so signs are taken from
    the centre. How many bits part a label's vectors well enough follows from the
    angles between some of them; those close to each other can't be parted.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in _by_length(batch):
                labels, of, n = np.unique(part.column("label").to_numpy(), return_inverse=True, return_counts=True)
                sums = np.zeros((len(labels), length))
                np.add.at(sums, of, _matrix(part.column("vector")))
                columns = [pa.array(labels), pa.array(np.full(len(labels), length, np.int32)), pa.array(n), pa.array(list(sums))]
                yield pa.record_batch(columns, ["label", "length", "n", "total"])

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in _by_length(batch):
                part = part.take(pa.array(np.argsort(part.column("label").to_numpy(), kind="stable")))
                label, unit, spread = part.column("label").to_numpy(), _matrix(part.column("vector")), _centred(part)
                apart = (label[1:] == label[:-1]) & (np.einsum("ij,ij->i", unit[1:], unit[:-1]) < near)
                if not apart.any():
                    continue
                x, y = spread[1:][apart], spread[:-1][apart]
                norms = np.maximum(np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1), 1e-12)
                same = 1 - np.arccos(np.clip(np.einsum("ij,ij->i", x, y) / norms, -1, 1)) / math.pi
                labels, of, n = np.unique(label[1:][apart], return_inverse=True, return_counts=True)
                for bits in range(1, SIGNS + 1):
                    shared = np.bincount(of, same**bits, len(labels))
                    columns = [labels, np.full(len(labels), length, np.int32), np.full(len(labels), bits, np.int32), n, shared]
                    yield pa.record_batch([pa.array(c) for c in columns], ["label", "length", "bits", "pairs", "shared"])

    key = ["label", "length"]
    sums = stored(rows.mapInArrow(total, "label int, length int, n long, total array<double>"), "vector-sums")
    sizes = sums.groupBy(*key).agg(F.sum("n").alias("n"))
    means = (
        sums.select(*key, F.posexplode("total").alias("place", "part")).groupBy(*key, "place").agg(F.sum("part").alias("part"))
        .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("place", "part")))["part"].alias("total"))
    )
    centres = means.join(sizes, key).select(*key, "n", F.transform("total", lambda x: x / F.col("n")).alias("centre"))
    centres = stored(centres, "label-centres")
    placed = rows.withColumn("length", F.size("vector")).join(centres.drop("n"), key)

    met = stored(
        placed.select("label", "vector", "centre").mapInArrow(alike, "label int, length int, bits int, pairs long, shared double")
        .groupBy(*key, "bits").agg((F.sum("shared") / F.sum("pairs")).alias("shared")),
        "equal-signs",
    )
    enough = F.min(F.when(F.col("n") * F.col("shared") <= TOGETHER, F.col("bits")))
    bits = met.join(centres.select(*key, "n"), key).groupBy(*key).agg(F.coalesce(enough, F.lit(SIGNS)).alias("bits"))
    # Distances stay the same around the centre, so a link's angle grows as vectors get shorter.
    spread = F.greatest(1 - F.aggregate("centre", F.lit(0.0), lambda total, x: total + x * x), F.lit(1e-12))
    angle = F.acos(F.greatest(1 - (1 - LINKED) / spread, F.lit(0.0)))
    chance = F.pow(1 - angle / math.pi, F.col("bits"))
    orders = F.least(F.greatest(F.ceil(math.log(1e-4) / F.log(1 - chance)), F.lit(4)), F.lit(ORDERS)).cast("int")
    suited = centres.join(bits, key, "left").withColumn("bits", F.coalesce("bits", F.lit(1)))
    suited = stored(suited.select(*key, "centre", "bits", orders.alias("orders")), "label-orders")
    return rows.withColumn("length", F.size("vector")).join(suited, key).drop("length")


def _ordered_neighbours(rows: DataFrame, near: float, seed: int) -> DataFrame:
    """Close pairs that stand near each other when vectors are sorted by the signs of random projections."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in _by_length(batch):
                spread = _centred(part)
                bits, orders = (part.column(c).to_numpy() for c in ("bits", "orders"))
                part = part.select(["id", "label", "vector"])
                used = np.arange(SIGNS) < bits[:, None]
                for order in range(orders.max()):
                    axes = np.random.default_rng([seed, order, length]).normal(size=(length, SIGNS + 1))
                    spots = spread @ axes
                    code = ((spots[:, :SIGNS] > 0) & used) @ (1 << np.arange(SIGNS, dtype=np.int64))
                    columns = [pa.array(np.full(len(code), order * 100_000 + length, np.int64)), pa.array(code), pa.array(spots[:, SIGNS])]
                    ordered = pa.record_batch([*part.columns, *columns], [*part.schema.names, "order", "code", "spot"])
                    yield ordered.filter(pa.array(orders > order))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            order, group, code = (table.column(c).to_numpy() for c in ("order", "label", "code"))
            ids = table.column("id").to_numpy()
            for length in np.unique(order % 100_000):
                at = np.flatnonzero(order % 100_000 == length)
                unit = _matrix(table.column("vector").take(pa.array(at)))
                for step in range(1, min(AHEAD + 1, len(at))):
                    x, y = at[:-step], at[step:]
                    same = (order[x] == order[y]) & (group[x] == group[y]) & (code[x] == code[y]) & (ids[x] != ids[y])
                    cosine = np.einsum("ij,ij->i", unit[:-step], unit[step:])
                    good = same & (cosine >= near)
                    yield _pairs(ids[x][good], ids[y][good], cosine[good])
            held = table.slice(max(0, table.num_rows - AHEAD))

    placed = rows.mapInArrow(place, "id long, label int, vector array<float>, order long, code long, spot double")
    keys = ["order", "label", "code", "spot"]
    return placed.repartitionByRange(*keys).sortWithinPartitions(*keys, "id").mapInArrow(compare, _PAIRS).distinct()


def _lists(pairs: DataFrame, size: int) -> DataFrame:
    """The closest neighbours ``node, near, cosine`` of every vector."""
    both = pairs.select(F.col("a").alias("node"), F.col("b").alias("near"), "cosine").unionByName(
        pairs.select(F.col("b").alias("node"), F.col("a").alias("near"), "cosine")
    )
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("cosine"), "near"))
    return both.withColumn("place", place).where(F.col("place") <= size).drop("place")


def _neighbours_of_neighbours(lists: DataFrame, rows: DataFrame, near: float) -> DataFrame:
    """Close pairs among the vectors of each list."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for around in batch.column("around"):
                ids = around.values.field("id").to_numpy()
                unit = _matrix(around.values.field("vector"))
                cosine = unit @ unit.T
                x, y = np.nonzero(np.triu(cosine >= near, 1))
                yield _pairs(ids[x], ids[y], cosine[x, y])

    around = lists.join(rows.select(F.col("id").alias("near"), "vector"), "near").groupBy("node").agg(
        F.collect_list(F.struct(F.col("near").alias("id"), "vector")).alias("around")
    )
    return around.mapInArrow(compare, _PAIRS)


def _degrees(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Exact numbers of links ``id, links``, by comparing the vectors of each component in blocks."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = (
        groups.join(sizes, "component").withColumnRenamed("node", "id").join(rows, "id")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "mine", "id", "vector", "copies")
    )

    def count(cell: pa.Table) -> pa.Table:
        unit = _matrix(cell.column("vector"))
        mine, copies = cell.column("mine").to_numpy(), cell.column("copies").to_numpy()
        # Vectors of one block meet in their own cell only.
        linked = unit @ unit.T >= LINKED
        if cell.column("low")[0].as_py() != cell.column("high")[0].as_py():
            linked &= mine[:, None] != mine
        np.fill_diagonal(linked, False)
        return pa.table({"id": cell.column("id"), "links": pa.array(linked @ copies)})

    return cells.groupBy("component", "low", "high").applyInArrow(count, "id long, links long").groupBy("id").agg(
        F.sum("links").alias("links")
    )


def _audit(rows: DataFrame, groups: DataFrame, degrees: DataFrame) -> float:
    """Share of its links found for a vector that has any, on average over a bounded sample.

    The sample is compared with every vector. A large component has one vector in
    it at most, so its many links can't hide that those of others are missing. The
    sample grows until enough of its vectors have links.
    """
    large = groups.groupBy("component").count().where(F.col("count") > NEIGHBOURS).select("component")
    crowd = groups.join(large, "component").where("node <> component").select(F.col("node").alias("id"))
    drawn = rows.join(crowd, "id", "left_anti").orderBy(F.xxhash64("id"), "id")
    size = AUDITED
    while True:
        sample = drawn.limit(size).toArrow()
        linked, share = _share_found(rows, sample, degrees) if sample.num_rows else (0, None)
        if linked >= AUDITED_LINKED or sample.num_rows < size or size >= AUDITED_MOST:
            _log.info("%d of %d audited vectors have links", linked, sample.num_rows)
            return 1.0 if share is None else share
        size *= 16


def _share_found(rows: DataFrame, sample: pa.Table, degrees: DataFrame) -> tuple[int, float | None]:
    """How many vectors of the sample have links, and the share of its links found for each of them on average."""
    shared = rows.sparkSession.sparkContext.broadcast(sample)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels = (shared.value.column(c).to_numpy() for c in ("id", "label"))
        sampled = shared.value.column("vector").combine_chunks()
        lengths = sampled.value_lengths().to_numpy()
        for batch in batches:
            own = batch.column("vector").value_lengths().to_numpy()
            for length in np.intersect1d(lengths, own):
                same, part = np.flatnonzero(lengths == length), batch.filter(pa.array(own == length))
                unit = _matrix(part.column("vector")).T
                for first in range(0, len(same), BLOCK):
                    at = same[first : first + BLOCK]
                    # Rounding must not ask for links that the search rightly left out.
                    linked = _matrix(sampled.take(pa.array(at))) @ unit >= LINKED + 1e-9
                    linked &= labels[at][:, None] == part.column("label").to_numpy()
                    linked &= ids[at][:, None] != part.column("id").to_numpy()
                    truth = linked @ part.column("copies").to_numpy()
                    yield pa.record_batch([pa.array(ids[at]), pa.array(truth)], ["id", "truth"]).filter(pa.array(truth > 0))

    truth = rows.mapInArrow(compare, "id long, truth long").groupBy("id").agg(F.sum("truth").alias("truth"))
    share = F.least(F.coalesce("links", F.lit(0)) / F.col("truth"), F.lit(1.0))
    return tuple(truth.join(degrees, "id", "left").agg(F.count("*"), F.avg(share)).first())


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors of the same label with a cosine of at least ``LINKED``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns ``vec_id, n_links,
    component_id, kept``: the number of other vectors linked directly, the smallest
    id reachable by links, and whether that is the vector itself. A vector that is
    NULL, empty, zero or holds a NULL or non-finite component, or has no label, links
    with nothing. Equal vectors are linked and compared once. Vectors of different
    lengths are never linked.
    """
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("vector"))
    usable = vectors.where(_usable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = stored(
        usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .select("id", F.col("label").cast("int").alias("label"), "vector", "copies"),
        "distinct-vectors",
    )
    near = 2 * LINKED**2 - 1  # two links away
    plain = rows.select("id", "label", "vector")
    suited = _with_orders(plain, near)
    found = None
    for attempt in range(ATTEMPTS):
        pairs = _ordered_neighbours(suited, near, attempt)
        found = stored(pairs if found is None else found.unionByName(pairs).distinct(), "close-pairs")
        known = found.count()
        for _ in range(ROUNDS):
            more = _neighbours_of_neighbours(_lists(found, NEIGHBOURS), plain, near)
            found = stored(found.unionByName(more).groupBy("a", "b").agg(F.max("cosine").alias("cosine")), "close-pairs")
            before, known = known, found.count()
            if known <= 1.02 * before:
                break
        groups = stored(components(found.where(F.col("cosine") >= LINKED)), "vector-groups")
        degrees = stored(_degrees(rows, groups), "link-counts")
        recall = _audit(rows, groups, degrees)
        _log.info("%.4f of the links of an audited vector found after %d sets of orders", recall, attempt + 1)
        if recall >= RECALL:
            break
    else:
        _log.warning("after %d sets of orders, only %.4f of the links of an audited vector are found", ATTEMPTS, recall)
    named = rows.join(groups.withColumnRenamed("node", "id"), "id", "left").join(degrees, "id", "left").select(
        "label", "vector", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    usable_ids = usable.join(named, ["label", "vector"]).select("vec_id", "component", "links")
    result = vectors.select("vec_id").join(stored(usable_ids.distinct(), "linked-vectors"), "vec_id", "left")
    return result.select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings with the number of links of each."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
