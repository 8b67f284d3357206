"""Training jobs: split and sample laws, dense index, ALS quality, exact predictions and precision@k."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from ludex.operators import ratings as rat
from ludex.plans import catalog_jobs as cj


def test_sample_is_stable_and_sized(spark, small):
    a = sorted(map(tuple, cj.sample_ratings(spark, small, fraction=0.05).collect()), key=str)
    b = sorted(map(tuple, cj.sample_ratings(spark, small, fraction=0.05).collect()), key=str)
    assert a == b
    n = spark.read.parquet(f"{small}/reviews_raw.parquet").count()
    assert abs(len(a) - 0.05 * n) <= 4 * math.sqrt(0.05 * n) + 1


def test_bernoulli_sample_ignores_partitioning(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    one = {r.k for r in rat.bernoulli_sample(df, 0.1, 42, [F.col("k")]).collect()}
    many = {r.k for r in rat.bernoulli_sample(df.repartition(13), 0.1, 42, [F.col("k")]).collect()}
    assert one == many and abs(len(one) - 2000) <= 4 * math.sqrt(0.09 * 20000) + 1
