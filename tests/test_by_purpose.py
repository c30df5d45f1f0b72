"""Queries without a fixed output, checked against brute force on small made-up rows
or against a property that must hold."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stakeflow.functions.json import LENIENT_OPTIONS, quote_numbers
from stakeflow.operators import control, ownership, records
from stakeflow.plans import records as record_jobs


def test_parse_json_column_is_lenient(spark):
    # Made-up capital-info texts: single quotes, a comment, a bad one and an empty list.
    rows = [
        (1, "[{'amomon': '10万', 'time': '2020-01-01', 'paymet': '货币'}]"),
        (2, '[/* note */ {"amomon": "5", "time": null, "paymet": "实物", "extra": 1}]'),
        (3, "[{broken"),
        (4, "[]"),
        (5, None),
    ]
    df = spark.createDataFrame(rows, "record_id bigint, capital_info string")
    parsed = F.from_json(quote_numbers(F.col("capital_info")), record_jobs.CAPITAL_INFO_SCHEMA, LENIENT_OPTIONS)
    got = {r.record_id: r.p for r in df.select("record_id", parsed.alias("p")).collect()}
    assert [tuple(e) for e in got[1]] == [("10万", "2020-01-01", "货币")]
    assert [tuple(e) for e in got[2]] == [("5", None, "实物")]
    assert got[3] is None and got[4] == [] and got[5] is None


def test_control_evidence_on_worked_example(spark):
    a = "P0000000000000001"
    edges = spark.createDataFrame(
        [(1, "2", Decimal("0.6")), (1, a, Decimal("0.25")), (2, a, Decimal("0.2"))],
        "company_id bigint, holder_id string, ratio decimal(13,12)",
    )
    flags = spark.createDataFrame([], "company_id bigint, is_closed boolean, is_stop_listed boolean")
    paths = ownership.ownership_paths(edges, flags, spark.createDataFrame([(1,)], "company_id bigint"))
    ctrl = spark.createDataFrame(
        [(1, a, Decimal("0.37"), 2), (9, "P0000000000000009", Decimal("0.1"), 4)],
        "company_id bigint, controller_id string, ratio decimal(26,6), rule int",
    )
    ev = {r.controller_id: r for r in control.control_evidence(ctrl, paths).collect()}
    assert ev[a].path_count == 2 and ev[a].reason == "both"
    assert [p["nodes"] for p in json.loads(ev[a].paths)] == [["1", a], ["1", "2", a]]
    assert ev["P0000000000000009"].path_count == 1 and len(json.loads(ev["P0000000000000009"].paths)) == 1


def test_path_documents_look_names_up_by_id_alone(spark, capsys):
    a, kind = "P0000000000000001", "decimal(13,12)"
    best = spark.createDataFrame(
        [(1, a, 1, ["1", "2", a], Decimal("0.30"), [Decimal("0.6"), Decimal("0.5")]), (1, a, 2, ["1", a], Decimal("0.25"), [Decimal("0.25")]),
         (1, "3", 1, ["1", "3"], Decimal("0.1"), [Decimal("0.1")])],
        f"company_id bigint, holder_id string, rank int, nodes array<string>, weight decimal(38,22), ratios array<{kind}>",
    )
    look = spark.createDataFrame([(1, a)], "company_id bigint, holder_id string")
    companies = spark.createDataFrame([(1, "甲"), (3, "丙")], "company_id bigint, name string")
    persons = spark.createDataFrame([(a, "王")], "person_id string, name string")
    documents = ownership.path_documents(best, look, companies, persons)
    [row] = documents.collect()
    long, short = json.loads(row.document)
    assert [(e["type"], e.get("name"), e.get("percent")) for e in long] == [
        ("summary", None, "30.0000"), ("node", "王", None), ("edge", None, "50.0000"), ("node", None, None),
        ("edge", None, "60.0000"), ("node", "甲", None),
    ]
    assert [e.get("id") for e in short if e["type"] == "node"] == [a, "1"]
    # What travels to the names by node holds no ratios.
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        ownership.path_documents(best, look, companies, persons).explain()
    finally:
        spark.conf.unset(threshold)
    plan = capsys.readouterr().out.splitlines()
    sent = [plan[i + 1] for i, line in enumerate(plan) if "Exchange hashpartitioning(node_id" in line]
    assert sent and not [line for line in sent if "ratios" in line]


def test_merge_tenders_prefers_valid_model_values(spark):
    model = json.dumps({"category": "无", "subcategory": "工程", "province_name": "",
                        "parties": [{"action": [{"client": [{"name": "甲公司"}], "supplier": {"entity": [{"name": "乙公司", "price": "1"}]}}]}]})
    rule = json.dumps({"category": "货物", "subcategory": "服务", "province": "北省", "city": "南市",
                       "buyers": ["丙公司、丁公司"], "winners": []})
    tenders = spark.createDataFrame(
        [(1, "u1", "t", "l", "0000-00-00 00:00:00", "x", "内容", rule, model, False, None),
         (2, "u2", "t", "l", "2024-01-01 00:00:00", "x", "  ", rule, None, False, None),
         (3, "u3", "t", "l", None, "x", None, None, None, True, None)],
        "tender_id bigint, uuid string, title string, link string, publish_time string, tender_type string, "
        "content string, rule_parse string, model_parse string, deleted boolean, updated_at timestamp_ntz",
    )
    companies = spark.createDataFrame([(10, "甲公司"), (11, "丙公司")], "company_id bigint, name string")
    areas = spark.createDataFrame(
        [(5, "南市", 9), (7, "南市 ", 1), (3, "北省", 8), (1, "北省", None), (4, None, 1)],
        "area_code bigint, area_name string, parent_code bigint",
    )
    out = {r.tender_id: r for r in records.merge_tenders(tenders, companies, areas).collect()}
    assert set(out) == {1, 2, 3}
    r1, r2, r3 = out[1], out[2], out[3]
    assert (r1.category, r1.subcategory, r1.province_code, r1.city_code) == ("货物", "工程", "1", "7")
    assert list(map(tuple, r1.buyers)) == [("10", "甲公司")] and list(map(tuple, r1.winners)) == [("", "乙公司")]
    assert r1.winner_prices == ["1"] and r1.publish_time is None and r1.content_ref == "tender/1"
    assert list(map(tuple, r2.buyers)) == [("11", "丙公司"), ("", "丁公司")] and r2.content_ref is None
    assert r3.deleted and (r3.category, r3.province_code, r3.buyers, r3.winner_prices) == ("", "", [], [])


def test_rebuild_equals_full_recompute(spark, data_root, monkeypatch):
    from stakeflow.operators import changes as ch
    from stakeflow.operators import merge as mg
    from stakeflow.plans import changes as change_jobs
    from stakeflow.plans import ownership as own_jobs
    from stakeflow.sources.tables import Tables, schema_pairs

    base = os.path.join(data_root, "sf0.001")
    t = Tables(spark, base)
    o = own_jobs.OwnershipInputs(spark, base)
    events = ch.drop_touch_updates(change_jobs.canal_events(t))
    tables = {n: mg.apply_changes(getattr(t, n), events.where(F.col("table_name") == n), k, schema_pairs(n))
              for n, k in change_jobs.TABLE_KEYS.items()}
    for n in ("persons", "person_links", "listed_filings"):
        tables[n] = getattr(t, n)
    new_paths = ownership.ownership_paths_from_tables(
        tables["companies"], tables["shareholders"], tables["person_links"], tables["company_tags"])
    chosen = change_jobs.impacted_companies(events, tables["shareholders"], new_paths)
    outputs = {
        "direct_holdings": own_jobs.direct_holdings_job(spark, base),
        "look_through": o.look.select(*ownership.LOOK_THROUGH_COLUMNS),
        "holding_totals": ownership.holding_totals(o.look, o.paths, 11),
        "holder_tags": ownership.holder_tags(o.look, t.companies, t.persons, o.flags),
        "actual_controllers": o.controllers.select(*control.CONTROLLER_COLUMNS),
    }
    rebuilt = own_jobs.rebuild_ownership(tables, outputs, chosen)
    with monkeypatch.context() as patch:
        # Known paths are enough: the graph isn't expanded again.
        patch.delattr(ownership, "ownership_paths")
        reused = own_jobs.rebuild_ownership(tables, outputs, chosen, paths=new_paths)
    assert rebuilt["look_through"].exceptAll(reused["look_through"]).count() == 0
    full_look = ownership.look_through(new_paths, tables["companies"], tables["persons"])
    got = rebuilt["look_through"]
    assert got.exceptAll(full_look).count() == 0 and full_look.exceptAll(got).count() == 0
