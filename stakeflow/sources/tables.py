"""Declared schemas of the operational tables and a reader for a table folder.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder.  Reading with a declared schema keeps types stable across files and
lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "companies": (
        "company_id bigint, name string, credit_code string, org_type string, "
        "reg_status string, reg_capital string, entity_property int, display_mode int, "
        "latest_source int, head_company_id bigint, province string, city string, "
        "updated_at timestamp_ntz"
    ),
    "persons": (
        "person_id string, name_id bigint, name string, home_company_id bigint, "
        "updated_at timestamp_ntz"
    ),
    "person_links": (
        "link_id bigint, company_id bigint, name_id bigint, person_id string, "
        "deleted boolean, updated_at timestamp_ntz"
    ),
    "shareholders": (
        "record_id bigint, company_id bigint, company_name string, holder_name_id bigint, "
        "holder_name string, holder_kind int, kind_label string, subscribed_capital string, "
        "capital_info string, ratio decimal(24,12), source int, share_class string, "
        "ref_year int, is_history boolean, deleted boolean, updated_at timestamp_ntz"
    ),
    "listed_filings": (
        "filing_id bigint, company_id bigint, announced date, holder_name_id bigint, "
        "holder_name string, holder_is_org string, shares_held decimal(24,4), "
        "percent decimal(20,6), share_type string, deleted boolean, updated_at timestamp_ntz"
    ),
    "company_tags": (
        "tag_row_id bigint, company_id bigint, listing string, tag_id int, deleted boolean, "
        "updated_at timestamp_ntz"
    ),
    "officers": (
        "officer_id bigint, company_id bigint, staff_id string, staff_kind int, name string, "
        "position string, is_legal_rep boolean, is_history boolean, deleted boolean, "
        "start_date date, end_date date, updated_at timestamp_ntz"
    ),
    "disclosed_controllers": (
        "disclosure_id bigint, company_id bigint, controller_id string, "
        "controller_kind string, controller_name string, percent string, deleted boolean, "
        "updated_at timestamp_ntz"
    ),
    "topic_records": (
        "topic string, kafka_partition int, kafka_offset bigint, record_key string, "
        "record_value string, arrived timestamp_ntz"
    ),
    "tenders": (
        "tender_id bigint, uuid string, title string, link string, publish_time string, "
        "tender_type string, content string, rule_parse string, model_parse string, "
        "deleted boolean, updated_at timestamp_ntz"
    ),
    "patents": (
        "patent_id bigint, detail_id bigint, owner_ids string, patent_type string, "
        "publish_year string, application_year int, status_detail string, "
        "detail_status string, detail_deleted boolean, title string, application_no string, "
        "announce_no string, deleted boolean, updated_at timestamp_ntz"
    ),
    "area_codes": "area_code bigint, area_name string, parent_code bigint",
    "user_actions": (
        "action_id bigint, user_id bigint, action string, sku_id int, order_status int, "
        "amount decimal(12,2), event_name string, created timestamp_ntz, "
        "updated timestamp_ntz"
    ),
}

# Change logs carry the whole row after each change.
SCHEMAS |= {f"{x[:-1]}_changes": f"change_id bigint, op string, {SCHEMAS[x]}" for x in ("tenders", "patents")}


def schema_pairs(name: str) -> list[tuple[str, str]]:
    """The declared schema of a table as (column, type) pairs."""
    out, depth, cur = [], 0, ""
    for ch in SCHEMAS[name] + ",":
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            col, typ = cur.strip().split(" ", 1)
            out.append((col, typ.strip()))
            cur = ""
        else:
            cur += ch
    return out


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema.

    Tables without a declared schema are read with the schema stored in the
    Parquet footers.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).companies``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
