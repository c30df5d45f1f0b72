"""Publishing behind checks, on made-up rows."""

import datetime as dt

import pytest

from stakeflow.operators import publish

KEYS = ["a", "b"]
SCHEMA = "a int, b string, v int, w string"


def table(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_changes_turn_the_published_table_into_the_new_one(spark, scratch):
    shop = publish.PublishedTable(spark, scratch)
    assert shop.current() is None
    first = [(1, "x", 1, None), (1, "y", None, "q"), (2, "x", 3, "r"), (3, "z", 4, "s")]
    second = [(1, "x", 1, None), (1, "y", None, "p"), (3, "z", None, "s"), (4, "x", 9, "t")]
    assert shop.publish("2024-01-01", table(spark, *first), KEYS).count() == 4
    changes = shop.publish("2024-01-02", table(spark, *second), KEYS)
    assert sorted(map(tuple, changes.collect()), key=lambda r: r[:2]) == [
        (1, "y", "upsert", None, "p"), (2, "x", "delete", None, None), (3, "z", "upsert", None, "s"), (4, "x", "upsert", 9, "t"),
    ]
    assert sorted(map(tuple, shop.current().collect())) == second


@pytest.mark.parametrize("gate", ["empty", "nothing has changed", "would be published"])
def test_a_failed_check_leaves_the_last_version(spark, scratch, monkeypatch, gate):
    shop = publish.PublishedTable(spark, scratch)
    rows = [(1, "x", 1, None), (2, "x", 3, "r")]
    shop.publish("2024-01-01", table(spark, *rows), KEYS)
    new = {"empty": [], "nothing has changed": rows, "would be published": [(5, "x", 1, "a"), (6, "x", 1, "b")]}[gate]
    if gate == "would be published":  # a row gets lost on the way
        whole = publish.apply_changes
        monkeypatch.setattr(publish, "apply_changes", lambda *args: whole(*args).limit(1))
    with pytest.raises(publish.PublicationStopped, match=gate):
        shop.publish("2024-01-02", table(spark, *new), KEYS)
    assert sorted(map(tuple, shop.current().collect())) == rows


def officer(i, company, person, position, start=None, end=None, kind=2, deleted=False, history=False):
    return (i, company, person, kind, "n", position, False, history, deleted, start, end, dt.datetime(2024, 1, 1))
