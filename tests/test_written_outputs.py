"""What writers leave on disk, read back file by file.  All rows are made up for the tests."""

import glob
import itertools

import pytest
from pyspark.sql import functions as F
from stakeflow.operators import records as rec
from stakeflow.sources import export as io


def test_shards_hold_their_own_keys_only(spark, scratch):
    rows = spark.range(1000).withColumnRenamed("id", "company_id")
    io.write_sharded(rows, "company_id", 7, f"{scratch}/out")
    back = spark.read.parquet(f"{scratch}/out")
    assert back.count() == 1000
    assert back.where(F.col("company_id") % 7 != F.col("shard")).count() == 0


def test_a_second_typed_export_replaces_the_registered_rows(spark, scratch):
    for day in (1, 2):
        io.export_typed(spark.range(day).withColumnRenamed("id", "record_id"), f"{scratch}/day{day}", "typed_export_test")
        assert spark.table("typed_export_test").count() == day
    assert spark.read.parquet(f"{scratch}/day1").count() == 1
    spark.sql("DROP TABLE typed_export_test")


def test_names_are_linked_per_row_when_keys_repeat(spark):
    companies = spark.createDataFrame([("10", "A"), ("20", "B"), ("5", "B")], "company_id string, name string").select(
        F.col("company_id").cast("bigint"), "name"
    )
    rows = spark.createDataFrame(
        [(1, ["B", "x", "A"], ["A"]), (1, ["A"], []), (1, ["A"], []), (None, ["A", "A"], None)],
        "id int, buyers array<string>, winners array<string>",
    ).withColumn("winners", F.coalesce("winners", F.array().cast("array<string>")))
    got = sorted((r.id or 0, r.buyers_ids, r.winners_ids) for r in rec.link_name_arrays(rows, "id", ["buyers", "winners"], companies).collect())
    assert got == [(0, ["10", "10"], []), (1, ["10"], []), (1, ["10"], []), (1, ["5", "", "10"], ["10"])]
