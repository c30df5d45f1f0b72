"""Change state of live views over several batches.  All rows are made up."""

import datetime as dt
import json

from stakeflow.operators import merge as mg
from stakeflow.operators.changes import decode_canal
from stakeflow.sources.tables import SCHEMAS, Tables, schema_pairs
from stakeflow.streaming import views
from stakeflow.streaming.views import LiveOwnership

ROWS = 500


def change(offset, ts, op, record_id, company_id, old=None):
    message = {
        "database": "register", "table": "shareholders", "type": op, "es": ts, "isDdl": False,
        "data": [{"record_id": str(record_id), "company_id": str(company_id)}], "old": old and [old],
    }
    return ("ods.equity.binlog", 0, offset, None, json.dumps(message), dt.datetime(2024, 1, 1))


BATCHES = [
    [change(n, 10, "UPDATE", n, n + 1000) for n in range(40)],
    [change(40, 20, "DELETE", 3, 3), change(41, 20, "UPDATE", 900, 7, {"record_id": "7"}), change(42, 20, "UPDATE", 100, 5)],
    # An event older than the one applied before, and a deleted row that comes back.
    [change(43, 15, "UPDATE", 100, 6), change(44, 30, "INSERT", 3, 33)],
    [change(45, 40, "UPDATE", 101, 8)],
]


def test_later_batches_store_only_changed_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(views, "MERGE_EVERY", 2)
    names = [n for n, _ in schema_pairs("shareholders")]
    columns = ["cast(id AS bigint) AS record_id" if n == "record_id" else f"cast({'id' if n == 'company_id' else 'null'} AS {t}) AS {n}"
               for n, t in schema_pairs("shareholders")]
    spark.range(ROWS).selectExpr(*columns).write.parquet(f"{scratch}/tables/shareholders.parquet")
    for name in ("persons", "person_links", "listed_filings"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/tables/{name}.parquet")
    logs = [spark.createDataFrame(rows, SCHEMAS["topic_records"]) for rows in BATCHES]

    live = LiveOwnership(spark, f"{scratch}/tables", f"{scratch}/state", "mirror", buckets=4)
    for batch, log in enumerate(logs):
        live.process_batch(log, batch)
        live.process_batch(log, batch)  # a batch repeated after a stop
        events = decode_canal(spark.createDataFrame(sum(BATCHES[:batch + 1], []), SCHEMAS["topic_records"]))
        want = mg.apply_changes(Tables(spark, f"{scratch}/tables").shareholders, events, "record_id", schema_pairs("shareholders"))
        assert sorted(live.output().select(*names[:2]).collect()) == sorted(want.select(*names[:2]).collect())

    # Whole buckets at first and after two batches of changed rows: 3, 7, 100 and 900.
    assert live.store.versions("in_shareholders") == [0, 3]
    assert [live.store.latest("recent_shareholders", v + 1).count() for v in (1, 2)] == [4, 4]
