"""Change decoding, encoding, ordering and merges on small made-up messages."""

import json
import pytest
from pyspark.sql import functions as F

from stakeflow.operators import changes as ch
from stakeflow.operators import merge as mg

REC = "topic string, kafka_partition int, kafka_offset bigint, record_key string, record_value string, arrived timestamp_ntz"


def records(spark, values, topic="t"):
    return spark.createDataFrame([(topic, 0, i, None, v, None) for i, v in enumerate(values)], REC)


def canal(typ, data, old=None, table="tbl", es=1000, ddl=False):
    return json.dumps({"data": data, "database": "db", "es": es, "isDdl": ddl, "old": old, "table": table, "type": typ})


def test_canal_update_overlays_old_values(spark):
    msgs = [
        canal("UPDATE", [{"id": "1", "v": "b", "w": "x"}], [{"v": None}]),
        canal("INSERT", [{"id": "2", "v": "c"}, {"id": "3", "v": None}]),
        canal("DELETE", [{"id": "4", "v": "d"}]),
        canal("INSERT", [{"id": "5"}], ddl=True),
        canal("ALTER", [{"id": "6"}]),
        '{"data": [{"id": "7"}], "type": "INSERT"',
    ]
    got = {(r.pos, r.op, r.kafka_offset): (r.before, r.after) for r in ch.decode_canal(records(spark, msgs)).collect()}
    assert got == {
        (0, "UPDATE", 0): ({"id": "1", "v": None, "w": "x"}, {"id": "1", "v": "b", "w": "x"}),
        (0, "INSERT", 1): ({}, {"id": "2", "v": "c"}),
        (1, "INSERT", 1): ({}, {"id": "3", "v": None}),
        (0, "DELETE", 2): ({"id": "4", "v": "d"}, {}),
    }


def test_debezium_ops_and_exact_numbers(spark):
    src = {"db": "d", "table": "p", "ts_ms": 5}
    msgs = [
        json.dumps({"before": None, "after": {"a": 1}, "source": src, "op": "c"}),
        json.dumps({"before": None, "after": {"a": 1}, "source": src, "op": "r"}),
        '{"before": {"a": 1.10}, "after": {"a": 2.50}, "source": {"db": "d", "table": "p", "ts_ms": 5}, "op": "u"}',
        json.dumps({"before": {"a": 3}, "after": None, "source": src, "op": "d"}),
        json.dumps({"before": None, "after": {"a": 4}, "source": src, "op": "u"}),
        "not json",
    ]
    got = [(r.op, r.before, r.after, r.ts_ms) for r in ch.decode_debezium(records(spark, msgs)).orderBy("kafka_offset").collect()]
    assert got == [
        ("INSERT", {}, {"a": "1"}, 5),
        ("INSERT", {}, {"a": "1"}, 5),
        ("UPDATE", {"a": "1.10"}, {"a": "2.50"}, 5),
        ("DELETE", {"a": "3"}, {}, 5),
        ("UPDATE", {}, {"a": "4"}, 5),
    ]


def test_encode_then_decode_gives_the_event_back(spark):
    src = {"db": "d", "table": "p", "ts_ms": 7}
    msgs = [
        json.dumps({"before": {"id": 1, "s": "x", "n": None}, "after": {"id": 1, "s": "y", "n": None}, "source": src, "op": "u"}),
        json.dumps({"before": None, "after": {"id": 2, "s": "z"}, "source": src, "op": "c"}),
        json.dumps({"before": {"id": 3, "s": "q"}, "after": None, "source": src, "op": "d"}),
    ]
    events = ch.decode_debezium(records(spark, msgs))
    encoded = ch.encode_canal(events).select(*ch.COORDS, F.lit(None).cast("string").alias("record_key"),
                                             F.col("message").alias("record_value"),
                                             F.lit(None).cast("timestamp_ntz").alias("arrived"))
    back = ch.decode_canal(encoded)
    cols = ["kafka_offset", "db", "table_name", "op", "ts_ms", "before", "after"]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, events.select(*cols).collect()))
    first = json.loads(ch.encode_canal(events).orderBy("kafka_offset").first().message)
    assert first["old"] == [{"s": "x"}] and first["data"] == [{"id": "1", "s": "y", "n": None}]


def test_changed_columns_and_touch_filter(spark):
    msgs = [
        canal("UPDATE", [{"id": "1", "updated_at": "b"}], [{"updated_at": "a"}]),
        canal("UPDATE", [{"id": "2", "v": "1", "updated_at": "b"}], [{"v": "0", "updated_at": "a"}]),
        canal("UPDATE", [{"id": "3", "v": None}], [{"v": None}]),
        canal("INSERT", [{"id": "4", "updated_at": "b"}]),
    ]
    ev = ch.changed_columns(ch.decode_canal(records(spark, msgs)))
    got = {r.kafka_offset: r.changed for r in ev.collect()}
    assert got == {0: ["updated_at"], 1: ["updated_at", "v"], 2: [], 3: ["id", "updated_at"]}
    kept = sorted(r.kafka_offset for r in ch.drop_touch_updates(ev).collect())
    assert kept == [1, 2, 3]


def test_affected_keys_from_both_images(spark):
    msgs = [
        canal("UPDATE", [{"company_id": "10"}], [{"company_id": "20"}], table="shareholders"),
        canal("INSERT", [{"company_id": "abc"}, {"company_id": "0"}, {"company_id": None}], table="officers"),
        canal("INSERT", [{"company_id": "30"}], table="unknown"),
    ]
    got = ch.affected_keys(ch.decode_canal(records(spark, msgs)), {"shareholders": "company_id", "officers": "company_id"})
    assert sorted(r.company_id for r in got.collect()) == [10, 20]


SCHEMA = [("id", "bigint"), ("v", "string"), ("flag", "boolean")]


def ev_rows(spark, rows):
    """(ts_ms, offset, op, before, after) to event rows."""
    return spark.createDataFrame(
        [("t", 0, off, 0, "db", "tbl", op, ts, b, a) for ts, off, op, b, a in rows],
        "topic string, kafka_partition int, kafka_offset bigint, pos int, db string, table_name string, op string, "
        "ts_ms bigint, before map<string,string>, after map<string,string>",
    )


@pytest.fixture
def target(spark):
    return spark.createDataFrame([(1, "a", True), (2, "b", False), (3, "c", None)], "id bigint, v string, flag boolean")


def test_apply_changes_last_event_wins(spark, target):
    events = ev_rows(spark, [
        (5, 0, "UPDATE", {"id": "1"}, {"id": "1", "v": "a2", "flag": "0"}),
        (4, 1, "UPDATE", {"id": "1"}, {"id": "1", "v": "older", "flag": "1"}),
        (6, 2, "DELETE", {"id": "2"}, {}),
        (7, 3, "UPDATE", {"id": "3"}, {"id": "9", "v": "moved"}),
        (8, 4, "INSERT", {}, {"id": "4", "v": "new", "flag": "x"}),
    ])
    got = sorted(map(tuple, mg.apply_changes(target, events, "id", SCHEMA).collect()))
    assert got == [(1, "a2", False), (4, "new", None), (9, "moved", None)]


def test_messages_are_parsed_once(spark):
    log = spark.range(1).selectExpr(
        "'t' AS topic", "0 AS kafka_partition", "id AS kafka_offset", "concat('{', id, '}') AS record_value"
    )
    plans = [e._jdf.queryExecution().optimizedPlan().toString() for e in
             (ch.drop_touch_updates(ch.decode_canal(log)), ch.decode_debezium(log))]
    assert [p.count("from_json(") for p in plans] == [1, 1]
    assert plans[0].count("transform_values(") == 1


def test_replace_groups_empties_dirty_keys(spark):
    tgt = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, 30)], "id bigint, company_id bigint")
    rows = spark.createDataFrame([(5, 20)], "id bigint, company_id bigint")
    dirty = spark.createDataFrame([(10,), (20,)], "company_id bigint")
    got = sorted(map(tuple, mg.replace_groups(tgt, rows, dirty, "company_id").collect()))
    assert got == [(4, 30), (5, 20)]


def test_snapshot_changes_replay_gives_current(spark):
    base = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k bigint, s string")
    cur = spark.createDataFrame([(1, "a"), (2, None), (3, "d"), (4, "e")], "k bigint, s string")
    diff = mg.snapshot_changes(base, cur, "k")
    assert sorted((r.k, r.op) for r in diff.collect()) == [(3, "upsert"), (4, "upsert")]
    gone = spark.createDataFrame([(1, "a")], "k bigint, s string")
    diff2 = mg.snapshot_changes(base, gone, "k")
    assert sorted((r.k, r.op, r.s) for r in diff2.collect()) == [(2, "delete", None), (3, "delete", "c")]


def test_upsert_cells_null_text_and_survivors(spark):
    start = spark.createDataFrame([("01", {"a": "1", "b": "2"})], "row_key string, cells map<string,string>")
    events = ev_rows(spark, [
        (1, 0, "UPDATE", {}, {"k": "10", "a": "NULL"}),
        (2, 1, "INSERT", {}, {"k": "20", "c": "x"}),
        (3, 2, "DELETE", {"k": "10"}, {}),
    ])
    got = {r.row_key: r.cells for r in mg.upsert_cells(start, events, "k").collect()}
    assert got == {"01": {"a": None, "b": "2"}, "02": {"c": "x"}}


def test_merge_columns_new_null_overwrites(spark):
    tgt = spark.createDataFrame([(1, "n", "s", "cc", None)], "company_id bigint, name string, reg_status string, credit_code string, updated_at timestamp_ntz")
    schema = [("company_id", "bigint"), ("name", "string"), ("reg_status", "string"), ("credit_code", "string"), ("updated_at", "timestamp_ntz")]
    events = ev_rows(spark, [
        (1, 0, "UPDATE", {}, {"company_id": "1", "name": None, "updated_at": "2024-01-02 00:00:00"}),
        (2, 1, "INSERT", {}, {"company_id": "2", "name": "m", "credit_code": "zz", "updated_at": "2024-01-03 00:00:00"}),
    ])
    got = sorted(map(tuple, mg.merge_columns(tgt, events, "company_id", schema, ["name", "reg_status"]).collect()), key=lambda r: r[0])
    assert got[0] == (1, None, None, "cc", None)
    assert got[1][:4] == (2, "m", None, None) and got[1][4] is not None
