"""The chunked order operators agree with a plain window over each whole group,
including groups spread over many chunks and one group holding most rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logpulse.operators.sequences import previous_row, prior_max, row_numbers, running_sum


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    data = []
    for i in range(3000):
        g = "hot" if rng.random() < 0.6 else f"g{rng.randint(0, 20)}"
        data.append((g, rng.randint(0, 5000), i, rng.randint(-50, 50)))
    data.append(("lonely", 10, 99999, 1))
    return spark.createDataFrame(data, "g string, pos long, tie long, v long")


def _plain(df, fn):
    w = Window.partitionBy("g").orderBy("pos", "tie")
    return df.select("g", "pos", "tie", fn(w).alias("x"))


def _as_set(df, col):
    return {(r.g, r.pos, r.tie, r[col]) for r in df.select("g", "pos", "tie", col).collect()}


@pytest.mark.parametrize("chunk_size", [1, 37, 100000])
def test_row_numbers(rows, chunk_size):
    got = row_numbers(rows, ["g"], ["pos", "tie"], F.floor(F.col("pos") / chunk_size), out="x")
    want = _plain(rows, lambda w: F.row_number().over(w).cast("bigint"))
    assert _as_set(got, "x") == _as_set(want, "x")


def test_row_numbers_leave_out_null_groups_and_number_equal_rows(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 1, "x"), ("a", 9, ""), (None, 1, "y")], "g string, pos long, v string")
    for rows, want in ((df, [("a", 1), ("a", 2), ("a", 3)]), (df.where("false"), [])):
        got = row_numbers(rows, ["g"], ["pos"], F.floor(F.col("pos") / 5), out="x")
        assert sorted(got.columns) == ["g", "pos", "v", "x"] and sorted(tuple(r) for r in got.select("g", "x").collect()) == want


@pytest.mark.parametrize("chunk_size", [1, 37, 100000])
def test_prior_max(rows, chunk_size):
    got = prior_max(rows, ["g"], ["pos", "tie"], F.floor(F.col("pos") / chunk_size), "v", out="x")
    want = _plain(rows, lambda w: F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    assert _as_set(got, "x") == _as_set(want, "x")


@pytest.mark.parametrize("chunk_size", [1, 37, 100000])
def test_previous_row(rows, chunk_size):
    got = previous_row(rows, ["g"], ["pos", "tie"], F.floor(F.col("pos") / chunk_size), ["tie", "v"])
    want = _plain(rows, lambda w: F.lag("v").over(w))
    assert _as_set(got.withColumnRenamed("prev_v", "x"), "x") == _as_set(want, "x")


@pytest.mark.parametrize("chunk_size", [1, 37, 100000])
def test_running_sum(rows, chunk_size):
    got = running_sum(rows, ["g"], ["pos", "tie"], F.floor(F.col("pos") / chunk_size), "v", out="x")
    want = _plain(rows, lambda w: F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert _as_set(got, "x") == _as_set(want, "x")
