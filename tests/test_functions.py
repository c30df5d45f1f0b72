"""Column expressions on small made-up rows, including the odd cases."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from stakeflow.functions.entities import is_entity_id, is_valid_name
from stakeflow.functions.json import parse_text_map
from stakeflow.functions.numbers import compact_percent, truncate
from stakeflow.functions.times import epoch_seconds, parse_wall_time


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_entity_ids(spark):
    ids = ["", "0", "null", "NULL", "Null", "ABCDE123456", "ABCDEFGHIJ1234567", "123", "12345678901234567", None]
    got = [r.ok for r in one_col(spark, ids).select(is_entity_id("v").alias("ok")).collect()]
    assert got == [False, False, False, False, False, False, True, True, True, False]


def test_names(spark):
    names = [None, "", "  ", "null", " NuLL ", "甲公司"]
    got = [r.ok for r in one_col(spark, names).select(is_valid_name("v").alias("ok")).collect()]
    assert got == [False, False, False, False, False, True]


def test_names_of_white_space_are_no_names(spark):
    df = one_col(spark, ["\t", "\u3000", "", None, " NULL\t", "nullable", " a "])
    assert [r[0] for r in df.select(is_valid_name("v")).collect()] == [False] * 5 + [True] * 2


def test_truncation_and_compact(spark):
    df = one_col(spark, [Decimal("0.4999999"), Decimal("0.125"), Decimal("0.5"), Decimal("-0.1234567")], "decimal(24,12)")
    got = [(r.t, r.c) for r in df.select(truncate("v", 6, 26).alias("t"), compact_percent(F.col("v")).alias("c")).collect()]
    assert got == [
        (Decimal("0.499999"), "49_9999%"),
        (Decimal("0.125000"), "12_5%"),
        (Decimal("0.500000"), "50%"),
        (Decimal("-0.123456"), "-12_3456%"),
    ]


@pytest.mark.parametrize("text", ["2024-01-01", "2024-01-01 00:00:00", "20240101", "20240101000000"])
def test_times_at_utc8(spark, text):
    # Each form is epoch second 1704038400 when read at UTC+8.
    row = one_col(spark, [text]).select(epoch_seconds(parse_wall_time("v"), 8).alias("s")).first()
    assert row.s == 1704038400


def test_bad_times(spark):
    got = [r.s for r in one_col(spark, ["0000-00-00 00:00:00", "2024-13-01", None, "soon"]).select(
        epoch_seconds(parse_wall_time("v"), 8).alias("s")).collect()]
    assert got == [None, None, None, None]


def test_exact_json_text(spark):
    df = one_col(spark, ['{"a": 1.10, "b": 1704155816340, "c": "x", "d": null, "e": "{\\"k\\": 2}"}', "[1, 2]", '{"a": '])
    got = [r.m for r in df.select(parse_text_map(F.col("v")).alias("m")).collect()]
    assert got[0] == {"a": "1.10", "b": "1704155816340", "c": "x", "d": None, "e": '{"k": 2}'}
    assert got[1] is None and got[2] is None
