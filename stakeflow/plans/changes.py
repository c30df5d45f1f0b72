"""Change-stream jobs over the message log and the tables it changes.

Jobs that write take a ``path``: a new folder for their output.  Without one they
write below the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.operators import changes as ch
from stakeflow.operators import merge as mg
from stakeflow.operators import ownership as own
from stakeflow.operators.history import row_history
from stakeflow.operators.ownership import CLOSED_TAG_IDS
from stakeflow.runtime import scratch_path, write_step
from stakeflow.sources.export import export_typed, typed_images
from stakeflow.sources.tables import Tables
from stakeflow.sources.topics import consumer_lag, partition_by_key, read_topics, write_partitioned_log

# Topics of the message log: three Canal binlog topics, a Debezium patent topic and
# the API call log.
EQUITY_TOPIC = "ods.equity.binlog"
COMPANY_TOPIC = "ods.company.binlog"
STAFF_TOPIC = "ods.staff.binlog"
CANAL_TOPICS = [EQUITY_TOPIC, COMPANY_TOPIC, STAFF_TOPIC]
PATENT_TOPIC = "cdc.ipdb.patent"
API_TOPIC = "openapi.record"
ALL_TOPICS = CANAL_TOPICS + [PATENT_TOPIC, API_TOPIC]

# Key column of each table carried on the change topics.
TABLE_KEYS = {
    "shareholders": "record_id",
    "companies": "company_id",
    "company_tags": "tag_row_id",
    "officers": "officer_id",
    "disclosed_controllers": "disclosure_id",
}
OWNERSHIP_TABLES = {t: "company_id" for t in TABLE_KEYS}
SOURCE_DB = "corp_ods"

SHAREHOLDER_MIRROR_SCHEMA = [
    ("record_id", "bigint"), ("company_id", "bigint"), ("holder_name_id", "bigint"),
    ("holder_name", "string"), ("holder_kind", "int"), ("ratio", "decimal(24,12)"),
    ("ref_year", "int"), ("is_history", "boolean"), ("deleted", "boolean"),
    ("updated_at", "timestamp_ntz"),
]
COMPANY_ROW_SCHEMA = [
    ("company_id", "bigint"), ("name", "string"), ("reg_status", "string"), ("reg_capital", "string"),
    ("display_mode", "int"), ("latest_source", "int"), ("credit_code", "string"),
    ("updated_at", "timestamp_ntz"),
]
COMPANY_MERGE_COLUMNS = ["name", "reg_status", "reg_capital", "display_mode", "latest_source"]
TAG_SCHEMA = [
    ("tag_row_id", "bigint"), ("company_id", "bigint"), ("listing", "string"), ("tag_id", "int"),
    ("deleted", "boolean"), ("updated_at", "timestamp_ntz"),
]


def canal_events(t: Tables) -> DataFrame:
    """Each change event once, however often its record was replayed."""
    return ch.decode_canal(ch.distinct_records(t.topic_records, CANAL_TOPICS))


def table_events(t: Tables, table: str) -> DataFrame:
    """The change events of one table.

    Messages that don't name the table are left out before the log is
    de-duplicated, so only texts that matter are shuffled.  That shuffle also
    spreads the decoding, by far the dearest step, over all tasks, even if the
    log lies in few files.
    """
    named = t.topic_records.where(F.col("record_value").contains(f'"{table}"'))
    return ch.decode_canal(ch.distinct_records(named, CANAL_TOPICS)).where(F.col("table_name") == table)


def debezium_events(t: Tables) -> DataFrame:
    return ch.decode_debezium(ch.distinct_records(t.topic_records, [PATENT_TOPIC]))


def decode_canal_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """One change event per changed row of the Canal topics."""
    return canal_events(Tables(spark, base))


def decode_debezium_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """One change event per Debezium patent record."""
    return debezium_events(Tables(spark, base))


def normalize_change_times_job(spark: SparkSession, base: str) -> DataFrame:
    """Patent change images with their time fields as wall-clock text."""
    ev = ch.normalize_change_times(debezium_events(Tables(spark, base)))
    return ev.select(*ch.COORDS, "op", "before", "after")


def encode_canal_messages_job(spark: SparkSession, base: str) -> DataFrame:
    """Patent change events re-encoded as Canal JSON messages."""
    return ch.encode_canal(debezium_events(Tables(spark, base)))


def json_as_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """API log records as INSERT events of their fields."""
    t = Tables(spark, base)
    return ch.json_as_changes(ch.distinct_records(t.topic_records, [API_TOPIC]))


def changed_columns_job(spark: SparkSession, base: str) -> DataFrame:
    """Changed column names of every Canal change event."""
    return ch.changed_columns(canal_events(Tables(spark, base))).select(*ch.COORDS, "pos", "changed")


def drop_touch_updates_job(spark: SparkSession, base: str) -> DataFrame:
    """Change events less the updates that only touch updated_at."""
    return ch.drop_touch_updates(canal_events(Tables(spark, base))).select(*ch.COORDS, "pos", "table_name", "op")


def affected_companies_job(spark: SparkSession, base: str) -> DataFrame:
    """Companies whose derived ownership rows the change events make stale."""
    return ch.affected_keys(ch.drop_touch_updates(canal_events(Tables(spark, base))), OWNERSHIP_TABLES)


def impacted_companies(
    events: DataFrame, shareholders: DataFrame, paths: DataFrame, year: int = 2024
) -> DataFrame:
    """Seeds (companies named by the events, plus companies held directly by a seed
    whose tags changed) and every company with a seed on one of its paths."""
    seeds = ch.affected_keys(events, OWNERSHIP_TABLES)
    tagged = ch.affected_keys(events.where(F.col("table_name") == "company_tags"), {"company_tags": "company_id"})
    held = (
        own.live_register(shareholders, year)
        .where(F.col("holder_kind") == 2)
        .join(tagged.select(F.col("company_id").alias("holder_name_id")), "holder_name_id", "left_semi")
        .select("company_id")
    )
    seeds = seeds.unionByName(held).distinct()
    seed_text = seeds.select(F.col("company_id").cast("string").alias("node"))
    on_path = (
        paths.select("company_id", F.explode("nodes").alias("node"))
        .join(seed_text, "node", "left_semi")
        .select("company_id")
    )
    return seeds.unionByName(on_path).distinct()


def impacted_companies_job(spark: SparkSession, base: str) -> DataFrame:
    """Changed companies and every company whose look-through they can change."""
    t = Tables(spark, base)
    paths = own.ownership_paths_from_tables(t.companies, t.shareholders, t.person_links, t.company_tags)
    return impacted_companies(ch.drop_touch_updates(canal_events(t)), t.shareholders, paths)


def change_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Metadata-only change log with commit times at UTC+8."""
    return ch.change_audit(canal_events(Tables(spark, base)))


def route_changes_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Change events routed per table with action and table key; each route is
    written to its own folder ``route=<table>``."""
    routed = ch.route_changes(canal_events(Tables(spark, base)), TABLE_KEYS)
    path = path or scratch_path(spark, "routes")
    routed.write.partitionBy("route").parquet(path)
    return spark.read.schema(routed.schema).parquet(path).select(*routed.columns)


def backfill_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """The 2024 share register replayed as INSERT change events."""
    t = Tables(spark, base)
    return ch.backfill_changes(
        t.shareholders, SOURCE_DB, "shareholders",
        ["record_id", "company_id", "holder_name_id", "holder_kind", "ratio", "deleted"],
        F.col("ref_year") == 2024,
    )


def mirror_table_changes_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The share register with every change event applied, written as a new version."""
    t = Tables(spark, base)
    events = table_events(t, "shareholders")
    mirrored = mg.apply_changes(t.shareholders, events, "record_id", SHAREHOLDER_MIRROR_SCHEMA)
    return write_step(mirrored, path or scratch_path(spark, "register"))


def register_history_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every version of the share register's rows with the time it held, written to the
    new folder ``path`` (by default one below the shared checkpoint folder)."""
    t = Tables(spark, base)
    rows = row_history(t.shareholders, table_events(t, "shareholders"), "record_id", SHAREHOLDER_MIRROR_SCHEMA)
    return write_step(rows, path or scratch_path(spark, "register-history"))


def upsert_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Company rows replaced by their latest inserted or updated images."""
    t = Tables(spark, base)
    return mg.upsert_rows(t.companies, table_events(t, "companies"), "company_id", COMPANY_ROW_SCHEMA)


def merge_columns_job(spark: SparkSession, base: str) -> DataFrame:
    """Company images merged column by column into the register."""
    t = Tables(spark, base)
    return mg.merge_columns(
        t.companies, table_events(t, "companies"), "company_id", COMPANY_ROW_SCHEMA, COMPANY_MERGE_COLUMNS
    )


def insert_missing_job(spark: SparkSession, base: str) -> DataFrame:
    """Companies plus corporate holders that have no company row yet."""
    t = Tables(spark, base)
    cands = (
        t.shareholders.where((F.col("holder_kind") == 2) & F.col("holder_name_id").isNotNull())
        .groupBy(F.col("holder_name_id").alias("company_id"))
        .agg(F.min("holder_name").alias("name"))
    )
    target = t.companies.select("company_id", "name", "credit_code", "updated_at")
    return mg.insert_missing(target, cands, "company_id")


def replace_groups_job(spark: SparkSession, base: str) -> DataFrame:
    """Register rows of changed companies replaced by their recomputed rows."""
    t = Tables(spark, base)
    events = table_events(t, "shareholders")
    dirty = ch.affected_keys(events, {"shareholders": "company_id"})
    mirrored = mg.apply_changes(t.shareholders, events, "record_id", SHAREHOLDER_MIRROR_SCHEMA)
    cols = ["record_id", "company_id", "holder_name_id", "ratio", "deleted"]
    return mg.replace_groups(t.shareholders.select(*cols), mirrored.select(*cols), dirty, "company_id")


def mapped_load(target: DataFrame, events: DataFrame) -> DataFrame:
    """Keyed load of tag changes: rows of listing profile_tag only, removed when the
    last event deletes them or flags them deleted, with a derived closed flag."""
    latest = mg.latest_events(mg.keyed_events(events, "tag_row_id", free_old_keys=False))
    kept = target.select(*[n for n, _ in TAG_SCHEMA]).join(
        latest.select(F.col("_key").alias("tag_row_id")), "tag_row_id", "left_anti"
    )
    changed = latest.where(F.col("op") != ch.DELETE).select(*mg.image_row(TAG_SCHEMA))
    rows = kept.unionByName(changed).where(
        (F.col("listing") == "profile_tag") & ~F.coalesce(F.col("deleted"), F.lit(False))
    )
    return rows.select(
        "tag_row_id", "company_id", "tag_id",
        F.coalesce(F.col("tag_id").isin(CLOSED_TAG_IDS), F.lit(False)).alias("is_closed"),
        "updated_at",
    )


def mapped_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Profile tags with their change events applied and the closed flag derived."""
    t = Tables(spark, base)
    return mapped_load(t.company_tags, table_events(t, "company_tags"))


def upsert_cells_job(spark: SparkSession, base: str) -> DataFrame:
    """Wide-column copy of the company register with change events applied per cell."""
    t = Tables(spark, base)
    return mg.upsert_cells(mg.cells_of(t.companies, "company_id"), table_events(t, "companies"), "company_id")


def read_cells_job(spark: SparkSession, base: str) -> DataFrame:
    """Wide-column company rows of disclosed companies as JSON lines."""
    t = Tables(spark, base)
    keys = t.disclosed_controllers.select("company_id").where(F.col("company_id").isNotNull()).distinct()
    # Only the wanted rows and their events are turned into cells.
    wanted = keys.select(F.col("company_id").cast("string").alias("_id"))
    events = table_events(t, "companies").join(wanted, F.col("after")["company_id"] == F.col("_id"), "left_semi")
    start = mg.cells_of(t.companies.join(keys, "company_id", "left_semi"), "company_id")
    return mg.read_cells(mg.upsert_cells(start, events, "company_id"), keys, "company_id")


def propagate_keys_job(spark: SparkSession, base: str) -> DataFrame:
    """Register rows whose denormalised company or holder names a company change makes stale."""
    t = Tables(spark, base)
    changed = ch.affected_keys(table_events(t, "companies"), {"companies": "company_id"})
    return propagate_keys(changed, t.shareholders)


def propagate_keys(changed: DataFrame, register: DataFrame) -> DataFrame:
    """Turn changed company ids into the register rows that depend on them, as the
    held company or as a corporate holder."""
    by_company = register.join(changed, "company_id", "left_semi").select("record_id")
    by_holder = (
        register.where(F.col("holder_kind") == 2)
        .join(changed.select(F.col("company_id").alias("holder_name_id")), "holder_name_id", "left_semi")
        .select("record_id")
    )
    return by_company.unionByName(by_holder).distinct()


# Source column types of the register's change images.
SHAREHOLDER_SOURCE_TYPES = {
    "record_id": "bigint unsigned",
    "company_id": "bigint",
    "holder_name_id": "bigint",
    "holder_kind": "tinyint",
    "ratio": "decimal(24,12)",
    "ref_year": "int",
    "updated_at": "datetime",
}


def export_typed_job(
    spark: SparkSession, base: str, path: str | None = None, table: str = "register_changes"
) -> DataFrame:
    """Register change images typed by their source column types, written as Parquet
    and registered as ``table``."""
    events = table_events(Tables(spark, base), "shareholders")
    typed = typed_images(events, SHAREHOLDER_SOURCE_TYPES, keep=[*ch.COORDS, "pos", "op"])
    export_typed(typed, path or scratch_path(spark, table), table)
    return spark.table(table)


def read_topics_job(spark: SparkSession, base: str) -> DataFrame:
    """Records of all topics that arrived from 2024-07-01 on, replays collapsed."""
    return read_topics(Tables(spark, base).topic_records, ALL_TOPICS, start=dt.datetime(2024, 7, 1))


def publish_changes_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Canal messages keyed to 8 output partitions, each written to its own folder in order."""
    t = Tables(spark, base)
    keyed = partition_by_key(ch.distinct_records(t.topic_records, CANAL_TOPICS), 8)
    path = path or scratch_path(spark, "published")
    write_partitioned_log(keyed, path)
    return spark.read.schema(keyed.schema).parquet(path).select(*keyed.columns)


def consumer_lag_job(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: last consumed offset by 2024-12-01, lag and alert."""
    return consumer_lag(Tables(spark, base).topic_records, dt.datetime(2024, 12, 1), 100)

