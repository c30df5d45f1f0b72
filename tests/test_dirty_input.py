"""Input that is late, moved, malformed or incomplete.  All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from stakeflow.operators import changes as ch
from stakeflow.operators import merge as mg
from stakeflow.operators import records as rec
from stakeflow.sources.export import write_snapshot

RECORD = "topic string, kafka_partition int, kafka_offset bigint, record_key string, record_value string, arrived timestamp_ntz"
SCHEMA = [("company_id", "bigint"), ("name", "string"), ("updated_at", "timestamp_ntz")]
TIME = dt.datetime(2024, 5, 1)


def log(spark, *messages, topic="ods.company.binlog"):
    rows = [(topic, 0, i, None, m if isinstance(m, str) else json.dumps(m), TIME) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, RECORD)


def update(ts, rows, old):
    return {"database": "d", "table": "companies", "type": "UPDATE", "isDdl": False, "es": ts, "data": rows, "old": old}


def test_missing_before_images_do_not_stop_decoding(spark):
    message = update(1, [{"company_id": "1", "name": "a"}, {"company_id": "2", "name": "b"}], [{"name": "x"}])
    got = ch.decode_canal(log(spark, message)).orderBy("pos").collect()
    assert [r.before["name"] for r in got] == ["x", "b"]


def test_moved_rows_leave_the_old_key_its_own_image(spark):
    stored = spark.createDataFrame([(1, "stored", TIME)], "company_id bigint, name string, updated_at timestamp_ntz")
    events = ch.decode_canal(log(
        spark,
        update(1, [{"company_id": "1", "name": "edited"}], [{"name": "stored"}]),
        update(2, [{"company_id": "2", "name": "moved"}], [{"company_id": "1", "name": "edited"}]),
    ))
    rows = lambda df: {r.company_id: r.name for r in df.collect()}
    assert rows(mg.upsert_rows(stored, events, "company_id", SCHEMA)) == {1: "edited", 2: "moved"}
    assert rows(mg.merge_columns(stored, events, "company_id", SCHEMA, ["name"])) == {1: "edited", 2: "moved"}
    assert rows(mg.apply_changes(stored, events, "company_id", SCHEMA)) == {2: "moved"}


def test_malformed_extractions_give_no_rows(spark):
    rows = spark.createDataFrame([(1, '{"buyers": ["A、B"]}'), (2, '{"buyers": ["A"'), (3, None), (4, "")], "id int, rule_parse string")
    got = rec.listed_parties(rows).collect()
    assert [(r.id, r.buyers) for r in got] == [(1, ["A", "B"])]
    nested = rec.nested_parties(rows.withColumnRenamed("rule_parse", "model_parse"))
    assert [r.id for r in nested.collect()] == [1]


def test_roll_forward_knows_null_holders(spark):
    rows = spark.createDataFrame([(1, 5, None, 2023), (2, 5, None, 2024), (3, 6, None, 2023)],
                                 "record_id bigint, company_id int, holder int, ref_year int")
    got = mg.roll_forward(rows, ["company_id", "holder"], 2023, 2024).collect()
    assert sorted((r.record_id or 0, r.company_id) for r in got) == [(0, 6), (2, 5)]


def test_snapshot_day_can_become_empty(spark, scratch):
    rows = spark.range(3).withColumn("name", F.lit("x"))
    for day in ("20240101", "20240102"):
        write_snapshot(rows, f"{scratch}/t", day)
    write_snapshot(rows.limit(0), f"{scratch}/t", "20240102")
    assert {str(r.pt): r["count"] for r in spark.read.parquet(f"{scratch}/t").groupBy("pt").count().collect()} == {"20240101": 3}
