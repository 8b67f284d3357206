"""Column functions against plain-Python versions of the same rules on generated inputs."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ludex.functions.numbers import read_int, read_number
from ludex.functions.tags import parse_tag_list
from ludex.functions.text import token_count

TAG_CHARS = st.sampled_from(list("ab C,'\"[]é-&\t") + [" "])


def python_tag_rule(s):
    """The lenient list rule written out in Python."""
    if s is None:
        return []
    t = s.strip(" ")
    if t in ("", "[]"):
        return []
    t = re.sub(r"^\[|\]$", "", t).replace("'", "")
    return re.split(r",\s*", t)


def python_number(s):
    if s is None:
        return None
    try:
        v = float(s.strip(" "))
    except ValueError:
        return None
    return None if math.isnan(v) else v


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(TAG_CHARS, max_size=24)), min_size=1, max_size=40))
def test_tag_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_tag_list(F.col("s"))).collect()]
    assert got == [python_tag_rule(v) for v in values]


NUMBER_TEXT = st.one_of(
    st.none(),
    st.integers(-10**6, 10**6).map(str),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: f"{x:.4f}"),
    st.sampled_from(["", " 7 ", "2,5", "abc", "NaN", "1e3", "-0", "7.", ".5", "#N/A"]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_number_reading_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(read_number("s"), read_int("s")).collect()
    for v, (num, whole) in zip(values, rows):
        want = python_number(v)
        assert num == want
        if want is None or abs(want) >= 2**31:
            assert whole is None or want is not None
        else:
            assert whole == int(want)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("ab.,é") + [" ", "\t", "\n", " ", " "]), max_size=60), min_size=1, max_size=30))
def test_token_count_matches_python_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(token_count(F.col("t"))).collect()]
    assert got == [len(t.split()) for t in texts]
