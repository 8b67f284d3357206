"""Recommendations for all raters and blend weights on real requests, compared with plain loops."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from ludex.operators.recommend import blend_hits
from ludex.plans import recommender_jobs
from ludex.sources.tables import read_table


def test_weights_without_any_request(spark, tiny):
    scored = recommender_jobs.scored_candidates(spark, tiny)
    none = spark.createDataFrame([], "request_id long, game_id int")
    rows = blend_hits(scored, none, [0.0, 1.0], 5).where(F.col("requests") == 0).collect()
    assert len(rows) == 4 and all(r.precision_at_k is None and r.best == (r.weight == 0.0) for r in rows)
