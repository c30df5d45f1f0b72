"""Live tables against the same work over the final rows, for several cuts of a made-up change log."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stakeflow.operators import records
from stakeflow.sources.tables import SCHEMAS
from stakeflow.streaming.live_records import LivePatentStatistics, LiveTenders

NOW = dt.datetime(2025, 1, 1)


def patent(i, owners, kind="发明", year="2020", applied=2019, status="有效", deleted=False):
    return (i, 1, owners, kind, year, applied, status, "x", False, "t", "a", None, deleted, NOW)


PATENTS = [
    patent(1, "7;8"), patent(2, "7;7;0; "), patent(3, "8", None, None, None, " "), patent(4, "9", "外观"), patent(5, "7", deleted=True),
]
PATENT_CHANGES = [
    (1, "UPDATE", *patent(1, "8;10")), (2, "DELETE", *patent(4, "9", "外观")), (3, "UPDATE", *patent(5, "7", "外观")),
    (4, "UPDATE", *patent(1, "10", status="失效")), (5, "INSERT", *patent(6, "11;7", applied=None)), (6, "DELETE", *patent(6, "11;7")),
    (7, "INSERT", *patent(6, "12", year="2021")), (8, "UPDATE", *patent(2, None)), (9, "UPDATE", *patent(2, "7", "外观", "2020")),
]


def final_rows(rows, changes):
    """Per key the last change, as plain Python."""
    table = {r[0]: r for r in rows}
    for _, op, *row in sorted(changes, key=lambda c: c[0]):
        table.pop(row[0], None)
        if op != "DELETE":
            table[row[0]] = tuple(row)
    return list(table.values())


# Late and repeated changes, and a batch that is run again.
CUTS = [[[1, 2, 3, 4, 5, 6, 7, 8, 9]], [[4, 9, 6], [1, 2, 7], [3, 4, 5, 8]]]


def run(spark, make, changes, kind, cut):
    for batch_id, ids in enumerate(cut):
        batch = spark.createDataFrame([c for c in changes if c[0] in ids], SCHEMAS[kind])
        make().process_batch(batch, batch_id)
        if batch_id == len(cut) - 1:
            make().process_batch(batch, batch_id)
    return make()


@pytest.mark.parametrize("cut", CUTS)
def test_patent_statistics_follow_owners_and_status(spark, scratch, cut):
    stored = spark.createDataFrame(PATENTS, SCHEMAS["patents"])
    live = run(spark, lambda: LivePatentStatistics(spark, scratch, stored, 3), PATENT_CHANGES, "patent_changes", cut)
    got = {r.company_id: r for r in live.statistics().collect()}
    final = spark.createDataFrame(final_rows(PATENTS, PATENT_CHANGES), SCHEMAS["patents"])
    owners = records.patent_owners(final, keep=["application_year"]).withColumnRenamed("owner_id", "company_id")
    owners = owners.withColumn("application_year", F.coalesce(F.col("application_year").cast("string"), F.lit("0")))
    facets = records.facet_counts(owners, "company_id", ["patent_type", "status_detail"], owners.select("company_id").distinct())
    want = {(r.company_id, r.facet): r.counts for r in facets.collect()}
    assert sorted(got) == [7, 8, 10, 12]
    assert {(i, f) for i in got for f in ("patent_type", "status_detail")} == set(want)
    for i, row in got.items():
        assert row.types == want[i, "patent_type"] and row.statuses == want[i, "status_detail"]
    for year, column in (("publish_year", "publish_years"), ("application_year", "application_years")):
        stacks = records.stacked_counts(owners, "company_id", year, "patent_type").collect()
        assert {r.company_id: r.stack for r in stacks} == {i: row[column] for i, row in got.items()}
    assert {r.company_id: r["count"] for r in owners.groupBy("company_id").count().collect()} == {i: r.patent_count for i, r in got.items()}


def tender(i, content="内容", rule=None, model=None, deleted=False):
    return (i, f"u{i}", "t", "l", "2024-01-01 00:00:00", "x", content, rule, model, deleted, NOW)


RULE = json.dumps({"category": "货物", "province": "北省", "city": "南市", "buyers": ["甲公司"], "winners": ["乙公司;丙公司"]})
MODEL = json.dumps({"category": "工程", "parties": [{"action": [{"client": [{"name": "丁公司"}]}]}]})
TENDERS = [tender(1), tender(2, rule=RULE), tender(3, " "), tender(4, rule=RULE, model=MODEL)]
TENDER_CHANGES = [
    (1, "UPDATE", *tender(1, rule=RULE)), (2, "DELETE", *tender(2)), (3, "UPDATE", *tender(3, "到达", deleted=True)),
    (4, "UPDATE", *tender(4, rule=RULE)), (5, "INSERT", *tender(5, model=MODEL)), (6, "UPDATE", *tender(1, None, RULE, MODEL)),
    (7, "DELETE", *tender(5)), (8, "INSERT", *tender(2, "又来")), (9, "DELETE", *tender(9)),
]


@pytest.mark.parametrize("cut", CUTS)
def test_tender_records_and_contents_stay_in_step(spark, scratch, cut):
    companies = spark.createDataFrame([(10, "甲公司"), (11, "丙公司")], "company_id bigint, name string")
    areas = spark.createDataFrame([(1, "北省", None), (2, "南市", 1)], SCHEMAS["area_codes"])
    stored = spark.createDataFrame(TENDERS, SCHEMAS["tenders"])
    live = run(spark, lambda: LiveTenders(spark, scratch, stored, companies, areas, 3), TENDER_CHANGES, "tender_changes", cut)
    final = spark.createDataFrame(final_rows(TENDERS, TENDER_CHANGES), SCHEMAS["tenders"])
    want = records.merge_tenders(final, companies, areas)
    got = live.records().select(*want.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    assert sorted(map(tuple, live.contents().collect())) == [(2, "又来"), (3, "到达"), (4, "内容")]
    assert {r.tender_id for r in got.where("content_ref is not null").collect()} == {2, 3, 4}


def test_a_stopped_stream_goes_on_from_its_checkpoint(spark, scratch):
    stored = spark.createDataFrame(PATENTS, SCHEMAS["patents"])
    source = f"{scratch}/changes"
    for ids in ((4, 9, 6, 1), (2, 3, 5, 7, 8)):
        part = [c for c in PATENT_CHANGES if c[0] in ids]
        spark.createDataFrame(part, SCHEMAS["patent_changes"]).coalesce(1).write.mode("append").parquet(source)
        live = LivePatentStatistics(spark, f"{scratch}/state", stored, 2)
        stream = spark.readStream.schema(SCHEMAS["patent_changes"]).parquet(source)
        live.start(stream, f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
    assert {r.company_id: r.patent_count for r in live.statistics().collect()} == {7: 2, 8: 1, 10: 1, 12: 1}
