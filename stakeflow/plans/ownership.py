"""Ownership jobs over a table folder: holdings, paths, look-through, control and groups.

Jobs that write take a ``path``: a new folder for their output.  Without one they
write below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.operators import control as ctl
from stakeflow.operators import holdings as hold
from stakeflow.operators import ownership as own
from stakeflow.operators import relations as rel
from stakeflow.operators.rings import circular_holdings, corporate_stakes
from stakeflow.runtime import materialize, scratch_path, write_step
from stakeflow.sources.export import write_graph_csv, write_sharded
from stakeflow.sources.tables import Tables


class OwnershipInputs:
    """The ownership tables of one folder and the shared intermediate results.

    Paths, look-through rows and controllers are computed once per instance
    and written below the shared checkpoint folder, so a composed run (for
    example controllers plus control ability) expands the graph once and
    every later step starts from files, not from a long lineage.
    """

    def __init__(self, spark: SparkSession, base: str, year: int = 2024):
        self.t = Tables(spark, base)
        self.year = year
        self._paths: DataFrame | None = None
        self._look: DataFrame | None = None
        self._controllers: DataFrame | None = None

    @property
    def paths(self) -> DataFrame:
        if self._paths is None:
            t = self.t
            self._paths = own.ownership_paths_from_tables(
                t.companies, t.shareholders, t.person_links, t.company_tags, self.year
            )
        return self._paths

    @property
    def look(self) -> DataFrame:
        if self._look is None:
            self._look = materialize(own.look_through(self.paths, self.t.companies, self.t.persons))
        return self._look

    @property
    def controllers(self) -> DataFrame:
        if self._controllers is None:
            t = self.t
            self._controllers = materialize(
                ctl.actual_controllers(self.look, t.companies, t.persons, t.officers, t.disclosed_controllers)
            )
        return self._controllers

    @property
    def ability(self) -> DataFrame:
        t = self.t
        return ctl.control_ability(self.look, self.controllers, self.paths, t.companies, t.disclosed_controllers)

    @property
    def flags(self) -> DataFrame:
        t = self.t
        return own.company_flags(t.companies, t.company_tags, t.shareholders)


def ownership_paths_job(spark: SparkSession, base: str) -> DataFrame:
    """Every recorded upward ownership path of every company."""
    p = OwnershipInputs(spark, base).paths
    return p.select(
        "company_id", "holder_id", "level", "nodes", "ratios", "weight", "is_end", "is_cycle"
    )


def look_through_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Ultimate holders of every company with direct, total and bottleneck ratios,
    written as 100 shards by company."""
    o = OwnershipInputs(spark, base)
    rows = own.look_through(o.paths, o.t.companies, o.t.persons).select(*own.LOOK_THROUGH_COLUMNS)
    path = path or scratch_path(spark, "look-through")
    write_sharded(rows, "company_id", 100, path, mode="errorifexists")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def control_bottleneck_job(spark: SparkSession, base: str) -> DataFrame:
    """Widest-path strength per (company, holder) over all recorded paths."""
    return own.control_bottleneck(OwnershipInputs(spark, base).paths)


def top_paths_job(spark: SparkSession, base: str) -> DataFrame:
    """The 10 heaviest paths of each (company, holder)."""
    return own.top_paths(OwnershipInputs(spark, base).paths, 10).select(
        "company_id", "holder_id", "rank", "nodes", "weight"
    )


def holding_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Direct, indirect and total ratios with the 11 heaviest paths per pair."""
    o = OwnershipInputs(spark, base)
    return own.holding_totals(o.look, o.paths, 11)


def holder_tags_job(spark: SparkSession, base: str) -> DataFrame:
    """Major and controlling holder tags of look-through rows."""
    o = OwnershipInputs(spark, base)
    return own.holder_tags(o.look, o.t.companies, o.t.persons, o.flags)


def path_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """JSON path evidence per (company, holder) of the look-through table."""
    o = OwnershipInputs(spark, base)
    return own.path_documents(own.top_paths(o.paths, 10), o.look, o.t.companies, o.t.persons)


def company_flags_job(spark: SparkSession, base: str) -> DataFrame:
    """Closed, stop-listed, listed and partnership flags per company."""
    return OwnershipInputs(spark, base).flags


def resolve_person_ids_job(spark: SparkSession, base: str) -> DataFrame:
    """Person holders of the register mapped to person ids through live links."""
    t = Tables(spark, base)
    return own.resolve_person_ids(t.shareholders, t.person_links)


def resolve_entities_job(spark: SparkSession, base: str) -> DataFrame:
    """Name, name id and home company of every live holder id."""
    t = Tables(spark, base)
    ids = (
        own.with_holder_ids(own.live_register(t.shareholders), t.person_links)
        .where(F.col("holder_id").isNotNull())
        .select("holder_id")
        .distinct()
    )
    return resolve_entities(ids, t.companies, t.persons)


def resolve_entities(ids: DataFrame, companies: DataFrame, persons: DataFrame) -> DataFrame:
    """Attach name, name id and home company, choosing persons for 17-character ids."""
    dim = companies.select(
        F.col("company_id").cast("string").alias("holder_id"),
        F.lit("company").alias("_k"),
        "name",
        F.col("company_id").alias("name_id"),
        F.col("company_id").alias("home_company_id"),
    ).unionByName(
        persons.select(
            F.col("person_id").alias("holder_id"), F.lit("person").alias("_k"), "name", "name_id", "home_company_id"
        )
    )
    kind = F.when(F.length("holder_id") == 17, "person").otherwise("company")
    rows = ids.withColumn("kind", kind)
    return rows.join(dim, (rows.holder_id == dim.holder_id) & (rows.kind == dim._k), "left").select(
        rows.holder_id, "kind", "name", "name_id", "home_company_id"
    )


def direct_holdings_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Per company its current direct holders from the register or the latest filing,
    written as the holdings table."""
    t = Tables(spark, base)
    rows = hold.direct_holdings(t.companies, t.shareholders, t.listed_filings, t.person_links)
    return write_step(rows, path or scratch_path(spark, "holdings"))


def latest_filing_job(spark: SparkSession, base: str) -> DataFrame:
    """Live filings at each listed company's latest announcement date."""
    t = Tables(spark, base)
    return hold.latest_filing(t.listed_filings).select(
        "filing_id", "company_id", "announced", "holder_name_id", "percent"
    )


def top_holders_job(spark: SparkSession, base: str) -> DataFrame:
    """Holders with the largest ratio of each company, ties kept."""
    t = Tables(spark, base)
    return hold.top_holders(own.live_register(t.shareholders)).select(
        "record_id", "company_id", "holder_name_id", "ratio"
    )


def actual_controllers_job(spark: SparkSession, base: str) -> DataFrame:
    """Actual controllers of every company and the rule that decided them."""
    return OwnershipInputs(spark, base).controllers.select(*ctl.CONTROLLER_COLUMNS)


def control_ability_job(spark: SparkSession, base: str) -> DataFrame:
    """Holders with control ability that are not controllers."""
    return OwnershipInputs(spark, base).ability


def control_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Controllers per company and controlled companies per entity."""
    o = OwnershipInputs(spark, base)
    return ctl.control_counts(o.t.companies, o.t.persons, o.controllers, o.ability)


def control_evidence_job(spark: SparkSession, base: str) -> DataFrame:
    """Path count, reason and top paths of every controller."""
    o = OwnershipInputs(spark, base)
    return ctl.control_evidence(o.controllers, o.paths)


def group_roots_job(spark: SparkSession, base: str) -> DataFrame:
    """Companies that head corporate groups."""
    t = Tables(spark, base)
    return rel.group_roots(t.companies, t.shareholders)


def corporate_groups_job(spark: SparkSession, base: str) -> DataFrame:
    """Companies reached from each group root along largest-holder edges."""
    t = Tables(spark, base)
    return rel.corporate_groups(
        rel.group_roots(t.companies, t.shareholders), rel.largest_holder_edges(t.shareholders)
    )


def circular_holdings_job(spark: SparkSession, base: str) -> DataFrame:
    """Companies that hold themselves through others or directly, with their ring."""
    return circular_holdings(corporate_stakes(Tables(spark, base).shareholders))


def relation_edges_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed relationship edges into every validly named company."""
    o = OwnershipInputs(spark, base)
    t = o.t
    return rel.relation_edges(t.companies, t.officers, t.shareholders, t.person_links, o.controllers)


def prune_dangling_edges_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct holding edges whose holder and held company both exist."""
    t = Tables(spark, base)
    reg = own.with_holder_ids(own.live_register(t.shareholders), t.person_links).where(
        F.col("holder_id").isNotNull()
    )
    edges = reg.select(F.col("holder_id").alias("from_id"), F.col("company_id").alias("to_id"))
    nodes = t.companies.select(F.col("company_id").cast("string").alias("id")).unionByName(
        t.persons.select(F.col("person_id").alias("id"))
    )
    targets = t.companies.select(F.col("company_id").alias("to_id"))
    return rel.prune_dangling_edges(edges, nodes, targets)


def _write_graph(graph: DataFrame, path: str | None) -> DataFrame:
    """Write the rows as CSV files per element and return them."""
    graph = materialize(graph)
    write_graph_csv(graph, path or scratch_path(graph.sparkSession, "graph-csv"))
    return graph


def export_ownership_graph_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Node and edge rows of the ownership graph, written as CSV files."""
    t = Tables(spark, base)
    return _write_graph(
        rel.export_ownership_graph(t.shareholders, t.companies, t.company_tags, t.person_links, t.persons), path
    )


def export_relation_graph_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Company and person nodes with relation and serve edges, written as CSV files."""
    o = OwnershipInputs(spark, base)
    t = o.t
    relations = rel.relation_edges(t.companies, t.officers, t.shareholders, t.person_links, o.controllers)
    return _write_graph(rel.export_relation_graph(t.companies, t.persons, relations, t.officers), path)


def rebuild_ownership(
    tables: dict[str, DataFrame],
    outputs: dict[str, DataFrame],
    chosen: DataFrame,
    year: int = 2024,
    paths: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Recompute direct holdings, look-through, totals, tags and controllers for the
    ``chosen`` companies from ``tables`` and replace all their rows in every output.

    ``tables`` holds companies, persons, shareholders, person_links,
    company_tags, officers, disclosed_controllers and listed_filings;
    ``outputs`` the current tables by the same names as the result.
    Companies are replaced by key, so a chosen company that recomputes to
    nothing is emptied.  ``paths`` are all ownership paths of ``tables``, if they are
    known already: those of the chosen companies are taken from them.
    """
    from stakeflow.operators.merge import replace_groups

    t = tables
    chosen = chosen.select("company_id").distinct()
    comps = t["companies"].join(chosen, "company_id", "left_semi")
    roots = own.path_roots(comps)
    if paths is None:
        edges = own.holding_edges(t["shareholders"], t["person_links"], year)
        paths = own.ownership_paths(edges, own.tag_flags(t["company_tags"]), roots)
    else:
        paths = materialize(paths.join(roots.distinct(), "company_id", "left_semi"))
    look = materialize(own.look_through(paths, t["companies"], t["persons"], roots=roots))
    flags = own.company_flags(t["companies"], t["company_tags"], t["shareholders"])
    fresh = {
        "direct_holdings": hold.direct_holdings(comps, t["shareholders"], t["listed_filings"], t["person_links"], year),
        "look_through": look.select(*own.LOOK_THROUGH_COLUMNS),
        "holding_totals": own.holding_totals(look, paths, 11),
        "holder_tags": own.holder_tags(look, t["companies"], t["persons"], flags),
        "actual_controllers": ctl.actual_controllers(
            look, t["companies"], t["persons"], t["officers"], t["disclosed_controllers"], only=chosen
        ).select(*ctl.CONTROLLER_COLUMNS),
    }
    return {name: replace_groups(outputs[name], rows, chosen, "company_id") for name, rows in fresh.items()}


def rebuild_ownership_job(spark: SparkSession, base: str) -> DataFrame:
    """Repair run: the ownership outputs of the stored tables, rebuilt for every
    company the change log makes stale from the tables with the log applied.
    Returns, per output and rebuilt company, its number of rows."""
    from stakeflow.operators import changes as ch
    from stakeflow.operators import merge as mg
    from stakeflow.plans.changes import TABLE_KEYS, canal_events, impacted_companies
    from stakeflow.sources.tables import schema_pairs

    o = OwnershipInputs(spark, base)
    t = o.t
    events = canal_events(t)
    tables = {
        name: mg.apply_changes(getattr(t, name), events.where(F.col("table_name") == name), key, schema_pairs(name))
        for name, key in TABLE_KEYS.items()
    }
    for name in ("persons", "person_links", "listed_filings"):
        tables[name] = getattr(t, name)
    tables = {k: materialize(v) for k, v in tables.items()}
    new_paths = own.ownership_paths_from_tables(
        tables["companies"], tables["shareholders"], tables["person_links"], tables["company_tags"]
    )
    chosen = materialize(impacted_companies(events, tables["shareholders"], new_paths))
    outputs = {
        "direct_holdings": direct_holdings_job(spark, base),
        "look_through": o.look.select(*own.LOOK_THROUGH_COLUMNS),
        "holding_totals": own.holding_totals(o.look, o.paths, 11),
        "holder_tags": own.holder_tags(o.look, t.companies, t.persons, o.flags),
        "actual_controllers": o.controllers.select(*ctl.CONTROLLER_COLUMNS),
    }
    rebuilt = rebuild_ownership(tables, outputs, chosen, paths=new_paths)
    report = None
    for name, df in rebuilt.items():
        part = (
            df.join(chosen, "company_id", "left_semi")
            .groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("output"), "company_id", "rows")
        )
        report = part if report is None else report.unionByName(part)
    return report
