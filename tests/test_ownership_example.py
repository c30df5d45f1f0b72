"""The hand-worked ownership example: a diamond, a cycle, a closed and a stop-listed
company, persons, a company without holders and a tie.  All rows are made up."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stakeflow import runtime
from stakeflow.operators import control, ownership
from stakeflow.runtime import bucketed_table

A = "P0000000000000001"
B = "P0000000000000002"

HOLDERS = {
    1: [("2", "0.60"), (A, "0.25"), ("3", "0.10"), ("5", "0.05")],
    2: [("4", "0.70"), (A, "0.20"), ("1", "0.10")],
    4: [(B, "0.80"), ("2", "0.20")],
    5: [(B, "1.00")],
    7: [("8", "1.00")],
    8: [("3", "1.00")],
    9: [(A, "0.50"), (B, "0.50")],
}


@pytest.fixture(scope="module")
def graph(spark):
    edges = spark.createDataFrame(
        [(c, h, Decimal(r)) for c, hs in HOLDERS.items() for h, r in hs],
        "company_id bigint, holder_id string, ratio decimal(13,12)",
    )
    companies = spark.createDataFrame(
        [(i, f"company {i}", "91" + str(i).zfill(16), None if i != 9 else 11) for i in range(1, 10)],
        "company_id bigint, name string, credit_code string, entity_property int",
    )
    persons = spark.createDataFrame(
        [(A, 101, "person a", 1), (B, 102, "person b", 1)],
        "person_id string, name_id bigint, name string, home_company_id bigint",
    )
    flags = spark.createDataFrame(
        [(3, True, False), (5, False, True)], "company_id bigint, is_closed boolean, is_stop_listed boolean"
    )
    roots = companies.select("company_id")
    paths = ownership.ownership_paths(edges, flags, roots)
    look = ownership.look_through(paths, companies, persons)
    return dict(edges=edges, companies=companies, persons=persons, flags=flags, paths=paths, look=look)


def _d(x):
    return Decimal(x).quantize(Decimal("0.000001"))


def test_look_through_matches_worked_example(graph):
    rows = {
        (r.company_id, r.holder_id): r
        for r in graph["look"].collect()
        if r.company_id in (1, 6, 7, 8, 9)
    }
    expected = {
        (1, "2"): ("0.60", "0.60", "0.60", 1, 3, 2, False),
        (1, "4"): ("0", "0.42", "0.60", 2, 2, 1, False),
        (1, "5"): ("0.05", "0.05", "0.05", 1, 1, 1, True),
        (1, A): ("0.25", "0.37", "0.25", 1, 2, 2, True),
        (1, B): ("0", "0.336", "0.60", 3, 3, 1, True),
        (6, "6"): ("1", "1", "1", 1, 1, 1, True),
        (7, "8"): ("1", "1", "1", 1, 1, 1, False),
        (8, "8"): ("1", "1", "1", 1, 1, 1, True),
        (9, A): ("0.50", "0.50", "0.50", 1, 1, 1, True),
        (9, B): ("0.50", "0.50", "0.50", 1, 1, 1, True),
    }
    assert set(rows) == set(expected)
    for key, (direct, total, bottle, first, last, count, end) in expected.items():
        r = rows[key]
        assert (r.direct, r.total, r.bottleneck) == (_d(direct), _d(total), _d(bottle)), key
        assert (r.first_level, r.last_level, r.path_count, r.is_end) == (first, last, count, end), key


def test_cycle_path_has_zero_weight(graph):
    cyc = [r for r in graph["paths"].collect() if r.is_cycle]
    assert [(r.company_id, r.nodes, r.weight) for r in cyc if r.company_id == 1] == [
        (1, ["1", "2", "4", "2"], Decimal(0))
    ]


def test_min_weight_boundary(spark):
    edges = spark.createDataFrame(
        [(1, "2", Decimal("0.001")), (2, "3", Decimal("0.001")), (3, "4", Decimal("0.999"))],
        "company_id bigint, holder_id string, ratio decimal(13,12)",
    )
    flags = spark.createDataFrame([], "company_id bigint, is_closed boolean, is_stop_listed boolean")
    roots = spark.createDataFrame([(1,)], "company_id bigint")
    got = {r.holder_id: r.weight for r in ownership.ownership_paths(edges, flags, roots).collect()}
    # 0.001 * 0.001 is exactly the threshold and is kept; one more hop falls below it.
    assert got == {"2": Decimal("0.001"), "3": Decimal("0.000001")}


def test_controllers_and_control_ability(spark, graph):
    officers = spark.createDataFrame(
        [(1, 9, A, 2, "A", "董事长", False, False, False)],
        "officer_id bigint, company_id bigint, staff_id string, staff_kind int, name string, "
        "position string, is_legal_rep boolean, is_history boolean, deleted boolean",
    )
    disclosed = spark.createDataFrame(
        [], "disclosure_id bigint, company_id bigint, controller_id string, percent string, deleted boolean"
    )
    ctrl = control.actual_controllers(
        graph["look"], graph["companies"], graph["persons"], officers, disclosed
    )
    # The candidates are found once, not anew for each rule that reads them.
    assert "max(total" not in ctrl._jdf.queryExecution().optimizedPlan().toString()
    roots = (1, 6, 7, 8, 9)
    got = {(r.company_id, r.controller_id, r.rule) for r in ctrl.collect() if r.company_id in roots}
    assert got == {(1, A, 2), (9, A, 3)}
    ability = control.control_ability(
        graph["look"], ctrl, graph["paths"], graph["companies"], disclosed
    )
    got = {(r.company_id, r.holder_id, r.rule) for r in ability.collect() if r.company_id in roots}
    assert got == {(1, "2", 5), (1, "4", 6), (1, B, 6), (7, "8", 6), (9, B, 6)}


def test_edges_of_a_large_holder_list_are_split_and_stay_in_place(spark, monkeypatch):
    # Company 1 is held by 2 to 40, company 2 by 41 to 80; with slices of 5 edges both are split.
    edges = spark.createDataFrame(
        [(1, str(h), Decimal("0.02")) for h in range(2, 41)] + [(2, str(h), Decimal("0.02")) for h in range(41, 81)],
        "company_id bigint, holder_id string, ratio decimal(13,12)",
    )
    flags = spark.createDataFrame([], "company_id bigint, is_closed boolean, is_stop_listed boolean")
    roots = spark.createDataFrame([(1,), (2,), (3,)], "company_id bigint")
    rows = lambda paths: sorted(map(tuple, paths.collect()))
    plain = rows(ownership.ownership_paths(edges, flags, roots))
    assert len(plain) == 39 + 40 + 40
    assert plain == rows(ownership.ownership_paths(edges, flags, roots, slice_edges=5))
    monkeypatch.setattr(runtime, "BUCKET_ROWS", 0)
    assert plain == rows(ownership.ownership_paths(edges, flags, roots, slice_edges=5))

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with bucketed_table(ownership.annotate_edges(edges, flags, 5), "edges", ["company_id", "slice"]) as stored:
            assert stored.groupBy("company_id", "slice").count().count() > 10
            frontier = roots.select(F.col("company_id").alias("last"), F.explode(F.array(F.lit(0), F.lit(1))).alias("last_slice"))
            plan = ownership.next_edges(frontier, stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_paths_are_cut_to_k_before_the_shuffle(graph):
    top = ownership.top_paths(graph["paths"], 2)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "row_number(), 2, Partial" in plan[plan.index("Exchange"):], plan
    assert max(r["count"] for r in top.groupBy("company_id", "holder_id").count().collect()) == 2
