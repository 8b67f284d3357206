"""Exploratory profile of the raw and clean tables.

Every statistic is an aggregation that combines map-side, so skewed keys (a
game holding a tenth of all reviews) collapse before the shuffle. Counts over
the same table share one ``agg``. Quartiles are exact without gathering a
column into one task: values are first counted per distinct value, and order
statistics are read off the running counts of that much smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.numbers import read_int, read_number
from ludex.operators.catalog import top_games
from ludex.operators.ratings import user_id

SUMMARY_COLUMNS = ("min_players", "max_players", "playing_time", "bayes_average", "avg_weight")
QUARTILES = (0.25, 0.5, 0.75)


def schema_string(df: DataFrame) -> str:
    """Columns in order as ``name:type`` joined by commas, with SQL simple type names."""
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: row count, column count and schema string."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(schema_string(df)).alias("schema"),
        )
        for name, df in tables.items()
    ]
    return _union_all(rows)


def null_blank_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column, rows that are NULL or blank after trimming spaces, in one pass per table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[
                F.count_if(F.col(c).isNull() | (F.trim(F.col(c).cast("string")) == "")).alias(f"m{i}")
                for i, c in enumerate(df.columns)
            ],
        )
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(df.columns)])
        )
        parts.append(
            counts.select(F.lit(name).alias("table_name"), stacked.alias("s"), "rows").select(
                "table_name", "s.column_name", "s.missing", "rows"
            )
        )
    return _union_all(parts)


#: Relative standard error of the distinct-count sketches.
SKETCH_ERROR = 0.005


def distinct_with_null(c: Column) -> Column:
    """Exact distinct count where NULL counts as one value when present."""
    return F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))


def approx_distinct_with_null(c: Column, rsd: float = SKETCH_ERROR) -> Column:
    """HyperLogLog++ distinct count (one pass, no shuffle of rows) plus one for NULL."""
    return F.approx_count_distinct(c, rsd) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))


def reviews_in_catalog(reviews_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw reviews whose id reads as a catalog game id, each review once."""
    return reviews_raw.withColumn("_gid", read_int("ID")).join(
        catalog.select(F.col("game_id").alias("_gid")), "_gid", "left_semi"
    )


def distinct_counts(
    reviews_raw: DataFrame, catalog: DataFrame, ratings: DataFrame, approximate: bool = False
) -> DataFrame:
    """Distinct users and games of raw reviews, of catalog reviews, of the catalog and of ratings.

    With ``approximate`` every count is a HyperLogLog++ sketch (about half a
    percent of relative error) merged across partitions instead of an exact distinct.
    """
    if approximate:
        count, plain, value_type = approx_distinct_with_null, (lambda c: F.approx_count_distinct(c, SKETCH_ERROR)), "double"
    else:
        count, plain, value_type = distinct_with_null, F.count_distinct, "bigint"
    raw = reviews_raw.agg(count(F.col("user")).alias("raw_users"), count(F.col("ID")).alias("raw_games"))
    matched = reviews_in_catalog(reviews_raw, catalog).agg(
        count(F.col("user")).alias("catalog_users"), count(F.col("ID")).alias("catalog_games")
    )
    ids = catalog.agg(plain(F.col("game_id")).alias("catalog_ids"))
    rated = ratings.agg(plain(F.col("user_id")).alias("rated_users"), plain(F.col("game_id")).alias("rated_games"))
    parts = [
        _metrics_to_rows(raw, ("raw_users", "raw_games"), value_type),
        _metrics_to_rows(matched, ("catalog_users", "catalog_games"), value_type),
        _metrics_to_rows(rated, ("rated_users", "rated_games"), value_type),
    ]
    if not approximate:
        parts.insert(2, _metrics_to_rows(ids, ("catalog_ids",), value_type))
    return _union_all(parts)


def _metrics_to_rows(frame: DataFrame, metrics: tuple[str, ...], value_type: str) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast(value_type).alias("value")) for m in metrics])
    return frame.select(F.explode(entries).alias("e")).select("e.metric", "e.value")


def unpivot_numeric(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``(column_name, value double)`` for every non-NULL value of the columns."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    )
    return df.select(stacked.alias("s")).select("s.column_name", "s.value").filter(F.col("value").isNotNull())


QUANTILE_BUCKETS = 256


def exact_quantiles(
    values: DataFrame, probabilities: tuple[float, ...] = QUARTILES, buckets: int = QUANTILE_BUCKETS
) -> DataFrame:
    """Exact quantiles per ``column_name`` with linear interpolation at position ``p*(n-1)``.

    Values are counted per distinct value, then split into ``buckets`` ranges
    by approximate quantile boundaries, so the running-count window spans one
    bucket of one column instead of a whole column; bucket offsets come from
    a table of per-bucket totals (columns x buckets rows). The boundaries are
    computed once and kept as a small local table, since two branches of the plan
    need the same ones.
    """
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = values.groupBy("column_name").agg(F.percentile_approx("value", cuts, 10 * buckets).alias("bounds"))
    bounds = F.broadcast(values.sparkSession.createDataFrame(bounds.collect(), bounds.schema))
    bucketed = counted.join(bounds, "column_name").select(
        "column_name", "value", "c",
        F.size(F.filter("bounds", lambda b: b < F.col("value"))).alias("bucket"),
    )
    in_bucket = Window.partitionBy("column_name", "bucket").orderBy("value")
    local = bucketed.withColumn(
        "local_upto", F.sum("c").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    totals = bucketed.groupBy("column_name", "bucket").agg(F.sum("c").alias("bucket_n"))
    before = Window.partitionBy("column_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "column_name", "bucket",
        F.coalesce(F.sum("bucket_n").over(before), F.lit(0)).alias("offset"),
        F.sum("bucket_n").over(Window.partitionBy("column_name")).alias("n"),
    )
    ranged = (
        local.join(offsets, ["column_name", "bucket"])
        .withColumn("upto", F.col("offset") + F.col("local_upto"))
        .withColumn("first_pos", F.col("upto") - F.col("c"))
    )
    aggs, quantiles = [], []
    for i, p in enumerate(probabilities):
        pos = F.lit(p) * (F.col("n") - 1)
        aggs += [
            F.max(F.when(_holds_position(F.floor(pos)), F.col("value"))).alias(f"lo{i}"),
            F.max(F.when(_holds_position(F.ceil(pos)), F.col("value"))).alias(f"hi{i}"),
            F.first(pos - F.floor(pos)).alias(f"fr{i}"),
        ]
        quantiles.append(
            (F.col(f"lo{i}") + (F.col(f"hi{i}") - F.col(f"lo{i}")) * F.col(f"fr{i}")).alias(f"q{int(round(p * 100))}")
        )
    return ranged.groupBy("column_name").agg(*aggs).select("column_name", *quantiles)


def _holds_position(k: Column) -> Column:
    """True on the distinct value whose run of sorted positions contains ``k``."""
    return (F.col("first_pos") <= k) & (k < F.col("upto"))


def numeric_summary(catalog: DataFrame, columns: tuple[str, ...] = SUMMARY_COLUMNS) -> DataFrame:
    """Count, mean, sample stddev, min, exact quartiles and max per numeric column."""
    values = unpivot_numeric(catalog, columns)
    moments = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    names = catalog.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(moments, "column_name", "left")
        .join(exact_quantiles(values), "column_name", "left")
        .select(
            "column_name",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            "mean", "stddev", "min", "q25", "q50", "q75", "max",
        )
    )


def approx_quartiles(catalog: DataFrame, columns: tuple[str, ...] = SUMMARY_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """Quartiles from Greenwald-Khanna sketches merged across partitions."""
    values = unpivot_numeric(catalog, columns)
    q = values.groupBy("column_name").agg(F.percentile_approx("value", list(QUARTILES), accuracy).alias("q"))
    names = catalog.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(q, "column_name", "left").select(
        "column_name", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def integer_histogram(df: DataFrame, columns: tuple[str, ...], first_edge: int, last_edge: int) -> DataFrame:
    """Counts on integer edges ``first_edge..last_edge``; the last bin is closed, values beyond are left out."""
    n_bins = last_edge - first_edge
    spark = df.sparkSession
    values = unpivot_numeric(df, columns).filter(
        (F.col("value") >= first_edge) & (F.col("value") <= last_edge)
    )
    binned = values.select(
        "column_name",
        F.least(F.floor(F.col("value")) - first_edge + 1, F.lit(n_bins)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame(
        [(c, b, first_edge + b - 1, first_edge + b) for c in columns for b in range(1, n_bins + 1)],
        "column_name string, bin int, lower int, upper int",
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def equal_width_histogram(values: DataFrame, value_col: str, n_bins: int) -> DataFrame:
    """``n_bins`` equal-width bins over the observed range of a non-NULL numeric column.

    The range is one global aggregate (two numbers) taken first; binning and
    counting are then a single scan with a map-side combined count. A constant
    column gives one bin with ``lower = upper``; no values give no rows.
    """
    spark = values.sparkSession
    x = F.col(value_col).cast("double")
    lo, hi = values.agg(F.min(x), F.max(x)).first()
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        return values.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(1).alias("bin"), F.lit(lo).alias("lower"), F.lit(lo).alias("upper"), "count"
        )
    width = (hi - lo) / n_bins
    near = F.floor((x - F.lit(lo)) / F.lit(width)) + 1
    # division may round across an edge, so the stated edges decide
    exact = near - (x < F.lit(lo) + (near - 1) * F.lit(width)).cast("int") + (x >= F.lit(lo) + near * F.lit(width)).cast("int")
    bin_expr = F.least(exact, F.lit(n_bins)).cast("int")
    counts = values.select(bin_expr.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, n_bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("upper"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def capped_playtime_histogram(catalog: DataFrame, cap: int = 180, n_bins: int = 30) -> DataFrame:
    capped = catalog.filter(F.col("playing_time").isNotNull()).select(
        F.least(F.col("playing_time"), F.lit(cap)).alias("x")
    )
    return equal_width_histogram(capped, "x", n_bins)


def rating_histogram(reviews_raw: DataFrame, n_bins: int = 20) -> DataFrame:
    ratings = reviews_raw.select(read_number("rating").alias("x")).filter(F.col("x").isNotNull())
    return equal_width_histogram(ratings, "x", n_bins)


def tag_frequency(catalog: DataFrame, column: str = "mechanics", k: int = 30, label: str = "mechanic") -> DataFrame:
    """The ``k`` most frequent tags, every occurrence counted; ties by tag."""
    counts = catalog.select(F.explode(column).alias(label)).groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col(label).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), label, "count")


def cooperative_count(catalog: DataFrame) -> DataFrame:
    return catalog.agg(
        F.count_if(F.col("is_cooperative")).alias("cooperative_games"),
        F.count(F.lit(1)).alias("games"),
    )


def catalog_coverage(reviews_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw reviews, those of catalog games, and their share."""
    raw = reviews_raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    matched = reviews_in_catalog(reviews_raw, catalog).agg(F.count(F.lit(1)).alias("matched_rows"))
    return _side_by_side(raw, matched).select(
        "raw_rows", "matched_rows",
        F.try_divide(F.col("matched_rows").cast("double"), F.col("raw_rows").cast("double")).alias("share"),
    )


def matrix_sparsity(reviews_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """``1 - rows / (users * games)`` over all reviews and over catalog reviews."""

    def scope(name: str, frame: DataFrame) -> DataFrame:
        agg = frame.agg(
            F.count(F.lit(1)).alias("rows"),
            distinct_with_null(F.col("user")).alias("users"),
            distinct_with_null(F.col("ID")).alias("games"),
        )
        cells = F.col("users").cast("double") * F.col("games").cast("double")
        return agg.select(
            F.lit(name).alias("scope"), "rows", "users", "games",
            F.when(cells > 0, F.lit(1.0) - F.col("rows").cast("double") / cells).alias("sparsity"),
        )

    return scope("all", reviews_raw).unionByName(scope("in_catalog", reviews_in_catalog(reviews_raw, catalog)))


def player_slice_stats(catalog: DataFrame, players: int = 2) -> DataFrame:
    fits = (F.col("min_players") <= players) & (F.lit(players) <= F.col("max_players"))
    return catalog.agg(
        F.count_if(fits).alias("games"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(fits, F.col("playing_time"))).alias("avg_playing_time"),
    ).select(
        F.lit(players).alias("players"),
        "games",
        F.try_divide(F.col("games").cast("double"), F.col("rows").cast("double")).alias("share"),
        "avg_playing_time",
    )


def ratings_per_game_hist(ratings: DataFrame) -> DataFrame:
    per_game = ratings.groupBy("game_id").agg(F.count(F.lit(1)).alias("ratings_per_game"))
    return per_game.groupBy("ratings_per_game").agg(F.count(F.lit(1)).alias("games"))


def ratings_per_user_hist(ratings: DataFrame) -> DataFrame:
    """How many users have each number of ratings (one row per count value)."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings_per_user"))
    return per_user.groupBy("ratings_per_user").agg(F.count(F.lit(1)).alias("users"))


def validate_exports(
    games: DataFrame,
    ratings: DataFrame,
    min_games: int = 20000,
    min_two_player: int = 0,
    min_ratings: int = 0,
    min_rated_games: int = 1000,
) -> DataFrame:
    """Row-count checks on the clean tables; a failed check is a row, never an error."""
    g = games.agg(
        F.count(F.lit(1)).alias("games_rows"),
        F.count_if((F.col("min_players") <= 2) & (F.col("max_players") >= 2)).alias("two_player_games"),
    )
    r = ratings.agg(F.count(F.lit(1)).alias("ratings_rows"), F.count_distinct("game_id").alias("rated_games"))
    checks = [
        ("games_rows", min_games, ">="),
        ("two_player_games", min_two_player, ">"),
        ("ratings_rows", min_ratings, ">"),
        ("rated_games", min_rated_games, ">"),
    ]
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("check"),
                F.col(name).cast("bigint").alias("value"),
                F.lit(threshold).cast("bigint").alias("threshold"),
                (F.col(name) >= threshold if op == ">=" else F.col(name) > threshold).alias("passed"),
            )
            for name, threshold, op in checks
        ]
    )
    return _side_by_side(g, r).select(F.explode(entries).alias("c")).select("c.*")


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two single-row aggregates in one row (both sides are exactly one row)."""
    return a.withColumn("_one", F.lit(1)).join(F.broadcast(b.withColumn("_one", F.lit(1))), "_one").drop("_one")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def eda_report(spark: SparkSession, games_raw: DataFrame, reviews_raw: DataFrame, catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every exploratory statistic as ``(section, item, key, value)`` rows."""
    raw_reviews = reviews_raw.select("user", "rating", "ID")

    def rows(df: DataFrame, section: str, item: Column, key: Column, value: Column) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"), item.cast("string").alias("item"),
            key.cast("string").alias("key"), value.cast("double").alias("value"),
        )

    tables = {"games_raw": games_raw, "reviews_raw": raw_reviews, "games_features": catalog, "ratings_implicit": ratings}
    summary = numeric_summary(catalog)
    summary_long = summary.select(
        "column_name",
        F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("v"))
                            for s in ("n", "mean", "stddev", "min", "q25", "q50", "q75", "max")])).alias("s"),
    )
    slice_long = player_slice_stats(catalog).select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("v"))
                            for s in ("games", "share", "avg_playing_time")])).alias("s"),
    )
    parts = [
        rows(table_profile(tables), "table_rows", F.col("table_name"), F.lit(None), F.col("row_count")),
        rows(null_blank_profile({"games_raw": games_raw, "reviews_raw": raw_reviews}), "missing",
             F.col("table_name"), F.col("column_name"), F.col("missing")),
        rows(distinct_counts(raw_reviews, catalog, ratings), "distinct", F.col("metric"), F.lit(None), F.col("value")),
        rows(summary_long, "numeric_summary", F.col("column_name"), F.col("s.stat"), F.col("s.v")),
        rows(integer_histogram(catalog, ("min_players", "max_players"), 1, 11), "hist_players",
             F.col("column_name"), F.col("bin"), F.col("count")),
        rows(capped_playtime_histogram(catalog), "hist_playtime_capped", F.lit("playing_time"), F.col("bin"), F.col("count")),
        rows(rating_histogram(raw_reviews), "hist_ratings", F.lit("rating"), F.col("bin"), F.col("count")),
        rows(tag_frequency(catalog), "tag_frequency", F.col("mechanic"), F.col("rank"), F.col("count")),
        rows(cooperative_count(catalog), "cooperative", F.lit("cooperative_games"), F.lit(None), F.col("cooperative_games")),
        rows(matrix_sparsity(raw_reviews, catalog), "sparsity", F.col("scope"), F.lit(None), F.col("sparsity")),
        rows(catalog_coverage(raw_reviews, catalog), "coverage", F.lit("share"), F.lit(None), F.col("share")),
        rows(slice_long, "two_player", F.col("s.stat"), F.lit(None), F.col("s.v")),
        rows(top_games(catalog, 20), "top_rated", F.col("name"), F.col("rank"), F.col("bayes_average")),
        rows(ratings_per_game_hist(ratings), "ratings_per_game", F.lit("games"), F.col("ratings_per_game"), F.col("games")),
    ]
    return _union_all(parts)


#: What can happen to a raw row, in the order in which the cleaning rules apply.
CLEANING_REASONS = (
    ("games_raw", ("game_id", "name", "year_published", "kept")),
    ("reviews_raw", ("user", "rating", "game_id", "not_in_catalog", "repeated", "kept")),
)


def cleaning_losses(
    games_raw: DataFrame, reviews_raw: DataFrame, catalog: DataFrame, min_year: int = 1900, max_year: int = 2026
) -> DataFrame:
    """Raw rows by the first cleaning rule that drops them, and rows kept, with their share of the table.

    Reviews are counted per user and game before anything is summed, so one of
    each pair's reviews is kept and the others are repeated.
    """
    game_reason = (
        F.when(read_int("id").isNull(), "game_id")
        .when(F.coalesce(F.length(F.trim("name")), F.lit(0)) == 0, "name")
        .when(~read_int("yearpublished").between(min_year, max_year), "year_published")
        .otherwise("kept")
    )
    known = catalog.select("game_id").distinct().withColumn("known", F.lit(True))
    review_reason = (
        F.when(F.col("user").isNull(), "user")
        .when(F.col("rating").isNull(), "rating")
        .when(F.col("game_id").isNull(), "game_id")
        .when(F.col("known").isNull(), "not_in_catalog")
        .otherwise("kept")
    )
    pairs = (
        reviews_raw.select("user", read_number("rating").alias("rating"), read_int("ID").alias("game_id"))
        .join(known, "game_id", "left")
        .select(review_reason.alias("reason"), user_id(F.col("user")).alias("user_id"), "game_id")
        .select("reason", *[F.when(F.col("reason") == "kept", F.col(c)).alias(c) for c in ("user_id", "game_id")])
        .groupBy("reason", "user_id", "game_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = F.when(F.col("reason") == "kept", F.lit(1)).otherwise(F.col("n"))
    parts = F.array(
        F.struct(F.col("reason"), first.cast("bigint").alias("n")),
        F.struct(F.lit("repeated").alias("reason"), (F.col("n") - first).cast("bigint").alias("n")),
    )
    reviews = pairs.select(F.explode(parts).alias("p")).select(F.lit("reviews_raw").alias("table_name"), "p.reason", "p.n")
    games = games_raw.select(F.lit("games_raw").alias("table_name"), game_reason.alias("reason"), F.lit(1).cast("bigint").alias("n"))
    counts = games.unionByName(reviews).groupBy("table_name", "reason").agg(F.sum("n").alias("rows"))
    reasons = games_raw.sparkSession.createDataFrame(
        [(table, reason) for table, names in CLEANING_REASONS for reason in names], "table_name string, reason string"
    )
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return reasons.join(counts, ["table_name", "reason"], "left").select("table_name", "reason", rows.alias("rows")).withColumn(
        "share", F.try_divide(F.col("rows").cast("double"), F.sum("rows").over(Window.partitionBy("table_name")).cast("double"))
    )
