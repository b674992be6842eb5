"""The assignment listing: paging, search patterns, audit times and row positions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tarewise.functions.patterns import like, like_to_regex
from tarewise.operators.ordering import with_positions


def test_like_patterns(spark):
    # Plates and descriptions made up for the test.
    values = ["AB-12345", "ac-19", "AD-1234", "xAC-1", "Ñandú 7", "ñandú 8", "50% off", "a_b", None, "  ab-1x  "]
    df = spark.createDataFrame([(v,) for v in values], "v string")

    def hits(pattern, **kw):
        return sorted(r["v"] for r in df.where(like("v", pattern, **kw)).collect())

    assert hits("%A[BC]-1_%") == sorted(["AB-12345", "ac-19", "  ab-1x  "])
    assert hits("%A[^B]-1%") == sorted(["AD-1234", "xAC-1", "ac-19"])
    assert hits("%a[b-c]-1_%", case_insensitive=False) == ["  ab-1x  ", "ac-19"]
    assert hits("ñandú%") == sorted(["Ñandú 7", "ñandú 8"])
    assert hits("%50[%]%") == ["50% off"]
    assert hits("a[_]b") == ["a_b"]
    assert hits("%") == sorted(v for v in values if v is not None)
    assert like_to_regex("a.b").endswith(r"a\.b\z")


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_positions_follow_the_order(spark, partitions):
    rnd = random.Random(partitions)
    ids = rnd.sample(range(1, 100000), 2500)
    df = spark.createDataFrame([(i, rnd.random()) for i in ids], "k bigint, x double")
    got = with_positions(df, ["k"], partitions=partitions).select("k", "position").collect()
    expected = {k: p for p, k in enumerate(sorted(ids), start=1)}
    assert {r["k"]: r["position"] for r in got} == expected
