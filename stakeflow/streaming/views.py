"""Live derived tables kept current from the change topics.

Each micro-batch (1) decodes the Canal messages of the batch, (2) applies the
events to the five changing input tables in global event order, (3) finds the
companies whose stored rows really changed and expands them to every company
that can be affected, and (4) recomputes only those companies and replaces all
of their output rows.  Dirty keys are de-duplicated within the batch only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.operators import changes as ch
from stakeflow.operators import control as ctl
from stakeflow.operators import holdings as hold
from stakeflow.operators import merge as mg
from stakeflow.operators import ownership as own
from stakeflow.operators import relations as rel
from stakeflow.runtime import materialize
from stakeflow.sources.tables import Tables, schema_pairs
from stakeflow.streaming.state import (
    BUCKET,
    CHANGED,
    STATE_BUCKETS,
    VersionStore,
    apply_ordered,
    bucket_of,
    current_rows,
    initial_state,
)

CANAL_TOPICS = ["ods.equity.binlog", "ods.company.binlog", "ods.staff.binlog"]
TABLE_KEYS = {
    "shareholders": "record_id",
    "companies": "company_id",
    "company_tags": "tag_row_id",
    "officers": "officer_id",
    "disclosed_controllers": "disclosure_id",
}
VIEWS = (
    "look_through", "direct_holdings", "holding_totals", "holder_tags", "controllers", "relation_edges", "mirror",
)
# Batches that store only changed rows before the buckets of a table are written again.
MERGE_EVERY = 16
# Tables whose events are applied, for views that don't read all of them.
PATH_TABLES = ["shareholders", "companies", "company_tags"]
VIEW_TABLES = {
    "mirror": ["shareholders"],
    "direct_holdings": ["shareholders", "companies"],
    "look_through": PATH_TABLES,
    "holding_totals": PATH_TABLES,
    "holder_tags": PATH_TABLES,
}


def ancestors(seeds: DataFrame, edges: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Seeds plus every company that reaches a seed through holding edges.

    A reverse breadth-first walk from the seeds over (company_id, holder_key)
    edges, one join per level with visited companies removed; it covers every
    root whose paths can pass through a seed.
    """
    up = materialize(edges.where(F.col("holder_key").isNotNull()).select("company_id", "holder_key").distinct())
    frontier = materialize(seeds.select("company_id").distinct())
    parts = [frontier]
    depth = 0
    while True:
        depth += 1
        visited = parts[0]
        for p in parts[1:]:
            visited = visited.unionByName(p)
        nxt = (
            frontier.join(up, frontier.company_id == up.holder_key)
            .select(up.company_id)
            .distinct()
            .join(visited, "company_id", "left_anti")
        )
        nxt, seen = materialize(nxt, {"n": F.count(F.lit(1))})
        if not seen["n"]:
            return visited
        parts.append(nxt)
        frontier = nxt
        if max_depth is not None and depth >= max_depth:
            raise RuntimeError(f"dependants are deeper than max_depth={max_depth}")


class LiveOwnership:
    """A live ownership view over a table folder and a stream of log records.

    ``view`` is one of look_through, direct_holdings, holding_totals,
    holder_tags, controllers, relation_edges or mirror (the share register
    itself).  With ``skip_touches`` updates that change only ``updated_at`` are
    not applied.  State and outputs are versioned below ``state_root`` by batch
    id.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        state_root: str,
        view: str = "look_through",
        year: int = 2024,
        buckets: int = STATE_BUCKETS,
        skip_touches: bool = False,
    ):
        if view not in VIEWS:
            raise ValueError(f"unknown view {view!r}")
        self.buckets = buckets
        self.skip_touches = skip_touches
        self.spark = spark
        self.base = Tables(spark, base)
        self.store = VersionStore(spark, state_root, buckets)
        self.view = view
        self.year = year
        self.tables = VIEW_TABLES.get(view, list(TABLE_KEYS))
        # Other tables whose events only name affected companies.
        self.watched = [n for n in TABLE_KEYS if n not in self.tables] if view in ("direct_holdings", "look_through") else []

    # -------------------------------------------------------------- state

    def table_state(self, name: str, before: int | None, buckets: list[int] | None = None) -> DataFrame:
        """The change state of a table: its rows changed of late, and the others as stored in buckets."""
        key = TABLE_KEYS[name]
        base = initial_state(getattr(self.base, name))
        rows = self.store.read_buckets(f"in_{name}", before, base, key, buckets)
        recent = self.recent_rows(name, before)
        if recent is None:
            return rows
        old = rows.join(recent.select(key), key, "left_anti").select(*rows.columns)
        if buckets is not None:
            recent = recent.where(F.col(BUCKET).isin(buckets))
        return old.unionByName(recent.select(*rows.columns))

    def _recent_versions(self, name: str, before: int | None) -> list[int]:
        """Batches that stored changed rows only, since buckets of the table were last written."""
        whole = [v for v in self.store.versions(f"in_{name}") if before is None or v < before]
        return [v for v in self.store.versions(f"recent_{name}") if v > max(whole, default=-1) and (before is None or v < before)]

    def recent_rows(self, name: str, before: int | None) -> DataFrame | None:
        """All rows changed since buckets of the table were last written, in their newest state."""
        versions = self._recent_versions(name, before)
        return self.spark.read.parquet(self.store.path(f"recent_{name}", versions[-1])) if versions else None

    def apply_events(self, name: str, events: DataFrame, batch_id: int) -> DataFrame:
        """Apply the events of a table to its state; returns the rows written, with ``_changed``.

        Buckets are written whole when they are first touched and after every
        ``MERGE_EVERY`` batches.  The batches between store only the rows changed since, so
        that the work of a batch follows its events and not the size of the table.
        """
        key, schema = TABLE_KEYS[name], schema_pairs(name)
        keys = materialize(mg.keyed_events(events, key, dict(schema)[key]).select(F.col("_key").alias(key)).distinct())
        buckets = self._buckets_of(keys, key)
        recent = self.recent_rows(name, batch_id)
        known = self.store.bucket_versions(f"in_{name}", batch_id)
        if set(buckets) <= set(known) and len(self._recent_versions(name, batch_id)) < MERGE_EVERY:
            rows = self.table_state(name, batch_id, buckets).join(keys, key, "left_semi")
            if recent is not None:
                rows = rows.unionByName(recent.join(keys, key, "left_anti").select(*rows.columns))
            return self.store.write(f"recent_{name}", batch_id, apply_ordered(rows, events, key, schema, self.buckets))
        if recent is not None:
            buckets = sorted({*buckets, *self._buckets_of(recent, key)})
        state = apply_ordered(self.table_state(name, batch_id, buckets), events, key, schema, self.buckets)
        self.store.write_buckets(f"in_{name}", batch_id, state, buckets)
        return self.spark.read.parquet(self.store.path(f"in_{name}", batch_id))

    def current_tables(self, before: int | None) -> dict[str, DataFrame]:
        out = {n: current_rows(self.table_state(n, before)) for n in self.tables}
        for static in ("persons", "person_links", "listed_filings"):
            out[static] = getattr(self.base, static)
        return out

    @property
    def out_key(self) -> str:
        return "target_id" if self.view == "relation_edges" else "company_id"

    def _ensure_initial_output(self) -> None:
        """Compute the view over the stored tables once, if it is wanted before the first batch."""
        if self.view == "mirror" or self.store.versions(self.view):
            return
        self._write_output(-1, self.compute(self.current_tables(-1), None), list(range(self.buckets)))

    def _write_output(self, batch_id: int, rows: DataFrame, buckets: list[int]) -> None:
        # Gathered by bucket, or every task would write a small file into each.
        rows = rows.withColumn(BUCKET, bucket_of(F.col(self.out_key), self.buckets)).hint("rebalance", F.col(BUCKET))
        self.store.write_buckets(self.view, batch_id, rows, buckets)

    def _output_base(self) -> DataFrame:
        first = self.store.versions(self.view)[0]
        return self.spark.read.parquet(self.store.path(self.view, first)).drop(BUCKET).where(F.lit(False))

    def output(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The newest complete output (before a batch id, if given)."""
        if self.view == "mirror":
            return self.current_tables(before)["shareholders"]
        self._ensure_initial_output()
        return self.store.read_buckets(self.view, before, self._output_base(), self.out_key, buckets)

    def _buckets_of(self, df: DataFrame, key: str) -> list[int]:
        """Distinct state buckets of the keys in ``df`` (at most the bucket count)."""
        return sorted(r[0] for r in df.select(bucket_of(F.col(key), self.buckets)).distinct().collect())

    # -------------------------------------------------------------- recompute

    def edges(self, t: dict[str, DataFrame]) -> DataFrame:
        """The holding edges of the tables, stored once for all steps of a batch."""
        if "edges" not in t:
            t["edges"] = materialize(own.holding_edges(t["shareholders"], t["person_links"], self.year))
        return t["edges"]

    def compute(self, t: dict[str, DataFrame], dirty: DataFrame | None) -> DataFrame:
        """The view's rows for the dirty companies (all companies when None)."""
        companies = t["companies"]
        if dirty is not None:
            companies_d = companies.join(dirty, "company_id", "left_semi")
        else:
            companies_d = companies
        if self.view == "direct_holdings":
            return hold.direct_holdings(companies_d, t["shareholders"], t["listed_filings"], t["person_links"], self.year)
        edges = self.edges(t)
        roots = own.path_roots(companies_d)
        paths = own.ownership_paths(edges, own.tag_flags(t["company_tags"]), roots)
        look = materialize(own.look_through(paths, companies, t["persons"], roots=roots))
        if self.view == "look_through":
            return look.select(*own.LOOK_THROUGH_COLUMNS)
        if self.view == "holding_totals":
            return own.holding_totals(look, paths)
        if self.view == "holder_tags":
            flags = own.company_flags(companies_d, t["company_tags"], t["shareholders"])
            return own.holder_tags(look, companies, t["persons"], flags)
        controllers = materialize(
            ctl.actual_controllers(look, companies, t["persons"], t["officers"], t["disclosed_controllers"], only=dirty)
        )
        if self.view == "controllers":
            ability = ctl.control_ability(look, controllers, paths, companies_d, t["disclosed_controllers"])
            return controllers.select(
                "company_id", F.col("controller_id").alias("entity_id"), "ratio", "rule", F.lit(True).alias("is_controller")
            ).unionByName(
                ability.select(
                    "company_id", F.col("holder_id").alias("entity_id"), F.col("total").alias("ratio"), "rule", "is_controller"
                )
            )
        edges_out = rel.relation_edges(companies, t["officers"], t["shareholders"], t["person_links"], controllers, self.year)
        if dirty is not None:
            edges_out = edges_out.join(dirty.select(F.col("company_id").alias("target_id")), "target_id", "left_semi")
        return edges_out.select(*rel.RELATION_COLUMNS)

    def control_counts(self) -> DataFrame:
        """Controllers per company and companies per controller, of the live controllers."""
        rows = self.output()
        t = self.current_tables(None)
        return ctl.control_counts(
            t["companies"], t["persons"],
            rows.where("is_controller").select("company_id", F.col("entity_id").alias("controller_id")),
            rows.where("not is_controller").select("company_id", F.col("entity_id").alias("holder_id")),
        )

    def dirty_companies(self, changed: dict[str, DataFrame], t: dict[str, DataFrame]) -> DataFrame:
        """Every company whose output rows can differ, given the changed ones per table."""
        seeds = reduce(DataFrame.unionByName, changed.values()).distinct()
        if self.view == "direct_holdings":
            return seeds
        tagged = changed.get("company_tags", seeds.limit(0))
        held = (
            own.live_register(t["shareholders"], self.year)
            .where(F.col("holder_kind") == 2)
            .join(tagged.select(F.col("company_id").alias("holder_name_id")), "holder_name_id", "left_semi")
            .select("company_id")
        )
        dirty = ancestors(seeds.unionByName(held), self.edges(t).withColumn("holder_key", own.as_company_key("holder_id")))
        if self.view in ("controllers", "relation_edges"):
            # A company's controllers also depend on the rows of the entities its
            # disclosures and officers name.
            ids = seeds.select(F.col("company_id").cast("string").alias("_id"))
            named = (
                t["disclosed_controllers"].join(ids, F.col("controller_id") == F.col("_id"), "left_semi").select("company_id")
                .unionByName(t["officers"].join(ids, F.col("staff_id") == F.col("_id"), "left_semi").select("company_id"))
            )
            dirty = dirty.unionByName(named).distinct()
        return dirty

    # -------------------------------------------------------------- one batch

    def process_batch(self, records: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of log records; safe to replay with the same id.

        An update that only touches ``updated_at`` is applied like any other, but
        makes a company dirty only if its stored row changes otherwise.  Of the input
        tables a batch mostly stores the changed rows only; of the output, kept in hash
        buckets of its key, it rewrites the buckets it touches.

        The first batch has no earlier output to mend: it computes all companies, once,
        with its events applied.  Only relation edges are computed before it too, as
        their lists of changes start from there.
        """
        if self.view == "relation_edges":
            self._ensure_initial_output()
        events = ch.decode_canal(ch.distinct_records(records, CANAL_TOPICS))
        if self.skip_touches:
            events = ch.drop_touch_updates(events)
        events = materialize(events.where(F.col("table_name").isin(self.tables + self.watched)))
        touched = {r.table_name for r in events.select("table_name").distinct().collect()}
        changed: dict[str, DataFrame] = {}
        for name in self.tables:
            if name not in touched:
                continue
            rows = self.apply_events(name, events.where(F.col("table_name") == name), batch_id)
            if self.view != "mirror":
                # Companies of the rows, old and new, that differ in more than their update time.
                changed[name] = rows.select(F.explode(CHANGED).alias("company_id")).distinct()
        if touched & set(self.watched):
            changed["watched"] = ch.affected_keys(ch.drop_touch_updates(events), dict.fromkeys(self.watched, "company_id"))
        if not changed:
            return
        t = self.current_tables(batch_id + 1)
        if not any(v < batch_id for v in self.store.versions(self.view)):
            self._write_output(batch_id, self.compute(t, None), list(range(self.buckets)))
            return
        dirty = materialize(self.dirty_companies(changed, t))
        key = self.out_key
        dirty_k = dirty.withColumnRenamed("company_id", key)
        out_bks = self._buckets_of(dirty_k, key)
        prev = self.output(before=batch_id, buckets=out_bks)
        fresh = self.compute(t, dirty)
        if self.view == "relation_edges":
            # Both the list of changes and the output read these rows.
            fresh = materialize(fresh)
        new_output = mg.replace_groups(prev, fresh, dirty_k, key)
        if self.view == "relation_edges":
            before_rows = prev.join(dirty_k, key, "left_semi").select(*prev.columns)
            diff = mg.row_diff(before_rows, fresh.select(*prev.columns))
            self.store.write("relation_changes", batch_id, diff)
        self._write_output(batch_id, new_output, out_bks)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None, query_name: str | None = None):
        """Run over a stream of log records with a checkpoint; ``trigger`` as in
        ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}``)."""
        w = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if query_name:
            w = w.queryName(query_name)
        w = w.trigger(**(trigger or {"processingTime": "1 minute"}))
        return w.start()


def run_batches(process: Callable[[DataFrame, int], None], batches: list[DataFrame], first_id: int = 0) -> None:
    """Feed prepared batches through a batch function, as a stream would."""
    for i, b in enumerate(batches):
        process(b, first_id + i)
