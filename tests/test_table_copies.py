"""Copies built from stored rows and a change log, on made-up rows in every order of batches."""

import itertools

from pyspark.sql import functions as F

from stakeflow.streaming.copies import EVENT_COLUMNS, TableCopies, stored_events

AREAS = "area_code bigint, area_name string, parent_code bigint"
EVENTS = (
    "topic string, kafka_partition int, kafka_offset bigint, pos int, table_name string, op string, ts_ms bigint, "
    "before map<string,string>, after map<string,string>"
)


def area(code, name):
    return {"area_code": str(code), "area_name": name}


def event(offset, op, before, after):
    return ("t", 0, offset, 0, "area_codes", op, 1000 + offset, before, after)


def test_newer_events_win_in_any_order(spark, scratch):
    stored = spark.createDataFrame([(1, "old", None), (2, "gone", None), (3, "kept", 1)], AREAS)
    log = spark.createDataFrame(
        [
            event(5, "UPDATE", area(1, "old"), area(1, "new")),
            event(6, "DELETE", area(2, "gone"), {}),
            event(7, "INSERT", {}, area(4, "added")),
            event(8, "UPDATE", area(4, "added"), area(5, "moved")),
            event(1, "UPDATE", area(3, "x"), area(3, "before the backfill")),
        ],
        EVENTS,
    ).select(*EVENT_COLUMNS)
    parts = [stored_events(stored, "area_codes"), log.where("kafka_offset < 7"), log.where("kafka_offset >= 7")]
    for n, order in enumerate(itertools.permutations(parts)):
        copies = TableCopies(spark, f"{scratch}/{n}", {"area_codes": "area_code"}, merge_every=2)
        copies.record_position(log.where(F.col("kafka_offset") >= 5))
        copies.record_position(log.where(F.col("kafka_offset") >= 8))  # the first position stays
        for i, part in enumerate(order):
            copies.process_batch(part, i)
            copies.process_batch(part, i)  # a batch repeated after a stop
        assert {tuple(r) for r in copies.copy("area_codes").collect()} == {(1, "new", None), (3, "kept", 1), (5, "moved", None)}


def test_events_enter_a_batch_as_typed_rows(spark, scratch):
    """Of the images, several times larger than the rows, nothing goes into a batch; keys may differ in type."""
    person = {"person_id": "p1", "name_id": "7", "name": "made up"}
    log = spark.createDataFrame(
        [
            event(1, "UPDATE", area(1, "a"), area(2, "b")),
            event(2, "UPDATE", area("03", "c"), area(3, "d")),  # the same key, written in two ways
            ("t", 0, 3, 0, "persons", "DELETE", 1003, person, {}),
            ("t", 0, 4, 0, "companies", "INSERT", 1004, {}, {"company_id": "1"}),
        ],
        EVENTS,
    ).select(*EVENT_COLUMNS)
    copies = TableCopies(spark, scratch, {"area_codes": "area_code", "persons": "person_id"})
    entries = copies.typed_entries(log)
    assert not [name for name, kind in entries.dtypes if "map<" in kind]
    name = F.when(~F.col("_gone"), F.col("area_codes.area_name"))
    rows = entries.select("table_name", "area_codes.area_code", name, "persons.person_id", "_gone").collect()
    assert {tuple(r) for r in rows} == {
        ("area_codes", 1, None, None, True), ("area_codes", 2, "b", None, False), ("area_codes", 3, "d", None, False),
        ("persons", None, None, "p1", True),
    }
