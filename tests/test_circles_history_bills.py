"""Rings of holdings, row history, statements and related parties on small made-up rows."""

import datetime as dt
import random
from decimal import Decimal
from stakeflow.operators.history import row_history
from stakeflow.operators.records import related_parties
from stakeflow.operators.rings import circular_holdings


def stakes(spark, rows):
    return spark.createDataFrame([(a, b, Decimal(r)) for a, b, r in rows], "parent bigint, child bigint, ratio decimal(24,12)")


def test_rings_and_what_they_hold_inside(spark):
    rows = [
        (1, 2, "0.5"), (2, 3, "0.25"), (3, 1, "0.1"), (3, 1, "0.2"),  # a ring with a parallel stake
        (3, 4, "0.9"), (4, 5, "0.3"), (5, 4, "0.4"), (4, 4, "0.05"),  # a second ring below it, one member holds itself
        (5, 6, "1"), (6, 7, "1"),                                     # a chain without a ring
        (9, 9, "0.01"),                                               # a company that only holds itself
    ]
    got = {tuple(r) for r in circular_holdings(stakes(spark, rows)).collect()}
    assert got == {
        (1, 1, 3, Decimal("0.3")), (2, 1, 3, Decimal("0.5")), (3, 1, 3, Decimal("0.25")),
        (4, 4, 2, Decimal("0.45")), (5, 4, 2, Decimal("0.3")), (9, 9, 1, Decimal("0.01")),
    }
    assert circular_holdings(stakes(spark, rows).where("parent = 6")).count() == 0


def test_rings_of_random_graphs(spark):
    rng = random.Random(5)
    links = {(rng.randrange(60), rng.randrange(60)) for _ in range(75)}
    reach = set(links)
    while True:
        more = {(a, d) for a, b in reach for c, d in links if b == c} - reach
        if not more:
            break
        reach |= more
    want = {a: min(b for x, b in reach if x == a and (b, a) in reach) for a, b in reach if (b, a) in reach}
    got = circular_holdings(stakes(spark, [(a, b, "0.1") for a, b in links])).collect()
    assert {r.company_id: r.ring_id for r in got} == want


def test_history_of_a_row(spark):
    schema = [("id", "bigint"), ("name", "string"), ("updated_at", "timestamp_ntz")]
    stored = spark.createDataFrame([(1, "a", None), (2, "z", None)], "id bigint, name string, updated_at timestamp_ntz")
    image = lambda i, name: {"id": str(i), "name": name}
    rows = [
        (1000, 0, "UPDATE", image(1, "a"), image(1, "a")),   # nothing but the time changed
        (2000, 1, "UPDATE", image(1, "a"), image(1, "x")),   # overtaken by the next event of the same time
        (2000, 2, "UPDATE", image(1, "x"), image(1, "b")),
        (3000, 3, "DELETE", image(1, "b"), {}),
        (4000, 4, "INSERT", {}, image(1, "b")),
        (5000, 5, "UPDATE", image(1, "b"), image(3, "b")),   # the row moves to another key
    ]
    events = spark.createDataFrame(
        [("t", 0, o, 0, op, ts, b, a) for ts, o, op, b, a in rows],
        "topic string, kafka_partition int, kafka_offset bigint, pos int, op string, ts_ms bigint, "
        "before map<string,string>, after map<string,string>",
    )
    at = lambda s: dt.datetime(1970, 1, 1, 0, 0, s)
    got = {tuple(r) for r in row_history(stored, events, "id", schema).collect()}
    assert got == {
        (1, 1, None, at(2), "a"), (1, 2, at(2), at(3), "b"), (1, 3, at(4), at(5), "b"),
        (2, 1, None, None, "z"), (3, 1, at(5), None, "b"),
    }


def calls(spark, rows):
    return spark.createDataFrame(
        [("org", "i", None, status, cost, made, dt.datetime.fromisoformat(arrived)) for status, cost, made, arrived in rows],
        "org_name string, interface_id string, billing_rules string, charge_status string, cost string, "
        "request_time string, arrived timestamp_ntz",
    )


def test_related_parties(spark):
    party = "array<struct<company_id:string,name:string>>"
    tenders = spark.createDataFrame(
        [
            (1, [("1", "A"), ("1", "A"), ("", "?")], [("2", "B"), ("1", "A")], False),
            (2, [("3", "C")], [("2", "B"), ("4", "D")], False),
            (3, [("1", "A")], [("1", "A")], True),
            (4, [("1", "A")], [], False),
        ],
        f"tender_id bigint, buyers {party}, winners {party}, deleted boolean",
    )
    companies = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "company_id bigint, name string")
    controllers = spark.createDataFrame([(2, "1"), (2, "P"), (3, "P"), (4, "Q")], "company_id bigint, controller_id string")
    got = {(r.tender_id, r.buyer_id, r.winner_id): (r.shared, r.related) for r in related_parties(tenders, companies, controllers).collect()}
    assert got == {
        (1, "1", "2"): (["1"], True), (1, "1", "1"): (["1"], True),
        (2, "3", "2"): (["P"], True), (2, "3", "4"): ([], False),
    }
