"""Jobs for tenders, patents, user tags, the API log, cleaning and audits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.functions import text as tx
from stakeflow.functions.entities import is_entity_id, is_valid_name
from stakeflow.functions.json import LENIENT_OPTIONS
from stakeflow.functions.numbers import compact_percent, truncate
from stakeflow.functions.times import epoch_seconds, parse_wall_time, wall_time
from stakeflow.operators import billing as bill
from stakeflow.operators import merge as mg
from stakeflow.operators import ownership as own
from stakeflow.operators import records as rec
from stakeflow.operators import stats as st
from stakeflow.operators.ownership import CLOSED_TAG_IDS
from stakeflow.operators.publish import PublishedTable
from stakeflow.plans.changes import API_TOPIC
from stakeflow.runtime import materialize, scratch_path, write_step
from stakeflow.sources.export import offload_content
from stakeflow.sources.tables import Tables
from stakeflow.streaming.state import VersionStore

# ---------------------------------------------------------------- cleaning


def validate_entities_job(spark: SparkSession, base: str) -> DataFrame:
    """Disclosed controllers with the entity rules they fail."""
    t = Tables(spark, base)
    failed = F.filter(
        F.array(
            F.when(~is_entity_id("controller_id"), F.lit("invalid_id")),
            F.when(~is_valid_name("controller_name"), F.lit("invalid_name")),
        ),
        lambda x: x.isNotNull(),
    )
    return t.disclosed_controllers.select("disclosure_id", failed.alias("failed")).withColumn(
        "is_valid", F.size("failed") == 0
    )


DATE_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def validate_dates_job(spark: SparkSession, base: str) -> DataFrame:
    """Shape and range checks of tender publish times and patent publish years."""
    t = Tables(spark, base)
    as_of = "2025-01-01 00:00:00"
    low = "1900-01-01 00:00:00"
    pt = F.col("publish_time")
    tenders = t.tenders.select(
        F.lit("publish_time").alias("kind"), F.col("tender_id").alias("row_id"), pt.alias("value"),
        F.coalesce(pt.rlike(DATE_TIME_SHAPE) & pt.between(low, as_of), F.lit(False)).alias("valid"),
    )
    py = F.col("publish_year")
    patents = t.patents.select(
        F.lit("publish_year").alias("kind"), F.col("patent_id").alias("row_id"), py.alias("value"),
        F.coalesce(py.rlike(r"^\d{4}$") & py.between("1900", "2025"), F.lit(False)).alias("valid"),
    )
    return tenders.unionByName(patents)


def classify_status_job(spark: SparkSession, base: str) -> DataFrame:
    """Registration status codes and the active flag of every company."""
    t = Tables(spark, base)
    return t.companies.select(
        "company_id", tx.status_code("reg_status").alias("status_code"), tx.is_active_status("reg_status").alias("is_active")
    )


def normalize_capital_job(spark: SparkSession, base: str) -> DataFrame:
    """Registered capital as an amount in hundredths and a currency."""
    t = Tables(spark, base)
    amount, currency = tx.capital_amount_and_currency(F.col("reg_capital"))
    return t.companies.select("company_id", amount.alias("amount"), currency.alias("currency"))


def normalize_roles_job(spark: SparkSession, base: str) -> DataFrame:
    """Officers' role lists cleaned into 、-separated names."""
    t = Tables(spark, base)
    return t.officers.where(F.col("position").isNotNull()).select(
        "officer_id", tx.normalize_roles("position").alias("roles")
    )


def format_ratios_job(spark: SparkSession, base: str) -> DataFrame:
    """Register ratios in the fixed styles, truncated toward zero."""
    t = Tables(spark, base)
    r = F.col("ratio")
    return t.shareholders.where(r.isNotNull()).select(
        "record_id",
        truncate(F.abs(r), 12, 38).alias("abs12"),
        truncate(r, 6, 26).alias("ratio6"),
        truncate(r * 100, 4, 30).alias("percent4"),
        compact_percent(r).alias("compact"),
    )


def normalize_times_job(spark: SparkSession, base: str) -> DataFrame:
    """Tender publish times as epoch seconds and dates at UTC+8, with day shifts."""
    t = Tables(spark, base)
    as_of = dt.date(2025, 1, 1)
    wall = parse_wall_time(F.col("publish_time"))
    pub_date = F.to_date(wall)
    return t.tenders.select(
        "tender_id",
        epoch_seconds(wall, 8).alias("epoch_s"),
        pub_date.alias("pub_date"),
        F.date_format(F.date_add(pub_date, 1), "yyyy-MM-dd").alias("next_day"),
        F.date_format(F.date_sub(F.lit(as_of), 7), "yyyyMMdd").alias("days_ago_pt"),
    )


CAPITAL_INFO_SCHEMA = "array<struct<amomon:string,time:string,paymet:string>>"


def parse_json_column_job(spark: SparkSession, base: str) -> DataFrame:
    """The register's capital-info JSON as typed payment entries."""
    from stakeflow.functions.json import quote_numbers

    t = Tables(spark, base)
    parsed = F.from_json(quote_numbers(F.col("capital_info")), CAPITAL_INFO_SCHEMA, LENIENT_OPTIONS)
    entries = F.transform(
        parsed,
        lambda e: F.struct(e["amomon"].alias("amount_text"), e["time"].alias("time"), e["paymet"].alias("payment")),
    )
    return t.shareholders.select("record_id", entries.alias("entries"))


def sanitize_delimited_job(spark: SparkSession, base: str) -> DataFrame:
    """Officer names and positions made safe for unquoted CSV."""
    t = Tables(spark, base)
    return t.officers.select(
        "officer_id", tx.strip_for_csv("name").alias("name"), tx.position_for_csv("position").alias("position")
    )


def union_keys_job(spark: SparkSession, base: str) -> DataFrame:
    """Company keys to purge: deregistered, closed-tagged or stop-listed."""
    t = Tables(spark, base)
    live = t.company_tags.where(~F.col("deleted"))
    return mg.union_keys(
        [
            t.companies.where(tx.is_deregistered("reg_status")),
            live.where((F.col("listing") == "profile_tag") & F.col("tag_id").isin(CLOSED_TAG_IDS)),
            live.where(F.col("listing") == "stop_list"),
        ],
        "company_id",
    )


def row_diff_job(spark: SparkSession, base: str) -> DataFrame:
    """Holding edges removed and added between the 2023 and 2024 registers."""
    t = Tables(spark, base)
    cols = ["company_id", "holder_name_id", "ratio"]
    live = t.shareholders.where(~F.col("deleted"))
    old = live.where(F.col("ref_year") == 2023).select(*cols)
    new = live.where(F.col("ref_year") == 2024).select(*cols)
    return mg.row_diff(old, new).select("op", *cols)


def roll_forward_year_job(spark: SparkSession, base: str) -> DataFrame:
    """The 2024 register plus 2023 holdings not yet carried into it."""
    t = Tables(spark, base)
    cols = ["record_id", "company_id", "holder_name_id", "ratio", "ref_year"]
    return mg.roll_forward(
        t.shareholders.select(*cols, "deleted"), ["company_id", "holder_name_id"], 2023, 2024,
        live=~F.col("deleted"),
    ).select(*cols)


def update_where_job(spark: SparkSession, base: str) -> DataFrame:
    """Percent-scaled register ratios rescaled, and the corrected rows touched."""
    t = Tables(spark, base)
    r = F.col("ratio")
    out = mg.update_where(
        t.shareholders.select("record_id", "ratio", "updated_at"),
        (r > 1) & (r < 100),
        {
            "ratio": (r / 100).cast("decimal(24,12)"),
            "updated_at": wall_time(dt.datetime(2025, 1, 1)),
        },
        flag="touched",
    )
    return out.select("record_id", "ratio", "touched", "updated_at")


def revoke_unlisted_job(spark: SparkSession, base: str) -> DataFrame:
    """Holder tags with the major flag cleared for companies off the listed allow-list."""
    from stakeflow.plans.ownership import OwnershipInputs

    o = OwnershipInputs(spark, base)
    tags = own.holder_tags(o.look, o.t.companies, o.t.persons, o.flags)
    allow = o.t.listed_filings.where(~F.col("deleted")).select("company_id").distinct()
    return revoke_unlisted(tags, allow)


def revoke_unlisted(tags: DataFrame, allow: DataFrame) -> DataFrame:
    """Clear ``is_major`` outside the allow-list and drop rows left with no flag."""
    on_list = allow.select("company_id").distinct().withColumn("_listed", F.lit(True))
    j = tags.join(on_list, "company_id", "left")
    return j.select(
        "company_id", "holder_id",
        (F.col("is_major") & F.coalesce("_listed", F.lit(False))).alias("is_major"),
        "is_controlling",
    ).where(F.col("is_major") | F.col("is_controlling"))


def settled_order_items_job(spark: SparkSession, base: str) -> DataFrame:
    """Lines of settled orders in the first quarter of 1995."""
    t = Tables(spark, base)
    return settled_order_items(t.lineitem, t.orders, dt.datetime(1995, 1, 1), dt.datetime(1995, 4, 1), "F", "R")


def settled_order_items(items: DataFrame, orders: DataFrame, start, end, status: str, excluded_flag: str) -> DataFrame:
    """Order lines joined to orders in a half-open period with a settled status.

    Lines without a return flag were not returned and count.

    Both filters sit directly above their scans, so they are pushed into the
    Parquet readers.
    """
    o = orders.where(
        (F.col("o_orderdate") >= wall_time(start)) & (F.col("o_orderdate") < wall_time(end)) & (F.col("o_orderstatus") == status)
    ).select("o_orderkey", "o_orderdate")
    li = items.where(~F.col("l_returnflag").eqNullSafe(excluded_flag)).select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_extendedprice"
    )
    return li.join(o, li.l_orderkey == o.o_orderkey).select(
        "l_orderkey", "l_linenumber", "l_partkey", "o_orderdate", "l_extendedprice"
    )


def ordered_page_job(spark: SparkSession, base: str) -> DataFrame:
    """Companies ranked 2001 to 3000 by id."""
    t = Tables(spark, base)
    return st.ordered_page(t.companies.select("company_id", "name"), ["company_id"], 1000, 2000)


def merge_tenure_periods_job(spark: SparkSession, base: str) -> DataFrame:
    """Officers' overlapping or touching periods per company merged."""
    t = Tables(spark, base)
    rows = t.officers.where(F.col("staff_id").isNotNull() & F.col("start_date").isNotNull() & ~F.col("deleted"))
    return st.merge_intervals(rows, ["company_id", "staff_id"], "start_date", "end_date")


def serving_roles(officers: DataFrame) -> DataFrame:
    return (
        officers.where((F.col("staff_kind") == 2) & F.col("staff_id").isNotNull() & ~F.col("deleted") & ~F.col("is_history"))
        .select(F.col("staff_id").alias("person_id"), "company_id")
        .distinct()
    )


def partner_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    """People serving together, per shared company, with meeting counts."""
    return st.partner_pairs(serving_roles(Tables(spark, base).officers))


PARTNER_KEYS = ["person_id", "partner_id", "company_id"]
PARTNER_DAYS = [dt.date(2023, 6, 30), dt.date(2023, 12, 31)]


def publish_partners_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Publish the people who serve together on two days, one after the other, and return
    what changed between them.  Versions lie in the folder ``path`` (by default a new
    one below the shared checkpoint folder)."""
    t = Tables(spark, base)
    table = PublishedTable(spark, path or scratch_path(spark, "partners"))
    for day in PARTNER_DAYS:
        changes = table.publish(day.isoformat(), st.partner_table(t.officers, t.persons, t.companies, day), PARTNER_KEYS)
    return changes


def rank_partners_job(spark: SparkSession, base: str) -> DataFrame:
    """Shared companies numbered per pair and partners ranked per person."""
    return st.rank_partners(st.partner_pairs(serving_roles(Tables(spark, base).officers)))


# Contact tiers by contact count and owner shares for the quota split.
QUOTA_TIERS = [("small", 1), ("medium", 5), ("large", 20)]
QUOTA_SHARES = [("owner_1", 0.5), ("owner_2", 0.3), ("owner_3", 0.2)]


def assign_by_quota_job(spark: SparkSession, base: str) -> DataFrame:
    """Companies tiered by officer count and split between owners by share."""
    t = Tables(spark, base)
    accounts = (
        t.officers.where(~F.col("deleted"))
        .groupBy(F.col("company_id").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("contacts"))
        .join(t.companies.select(F.col("company_id").alias("account_id"), "name"), "account_id")
        .withColumn("name", F.coalesce("name", F.lit("")))
    )
    shares = spark.createDataFrame(QUOTA_SHARES, "owner string, share double")
    return st.assign_by_quota(accounts, shares, QUOTA_TIERS)


def beneficiary_counts_job(spark: SparkSession, base: str, threshold: Decimal = Decimal("0.25")) -> DataFrame:
    """Beneficial owners: persons at the end of a company's ownership chains with a
    total of at least ``threshold``.  Counts per company and per beneficiary."""
    from stakeflow.plans.ownership import OwnershipInputs

    o = OwnershipInputs(spark, base)
    ben = o.look.where((F.col("holder_kind") == "person") & F.col("is_end") & (F.col("total") >= F.lit(threshold)))
    per_company = ben.groupBy(F.col("company_id").cast("string").alias("entity_id")).agg(
        F.count_distinct("holder_id").alias("beneficiaries")
    )
    per_person = ben.groupBy(F.col("holder_id").alias("entity_id")).agg(F.count_distinct("company_id").alias("companies"))
    entities = o.t.companies.select(F.col("company_id").cast("string").alias("entity_id")).unionByName(
        o.t.persons.select(F.col("person_id").alias("entity_id"))
    ).distinct()
    return entities.join(per_company, "entity_id", "left").join(per_person, "entity_id", "left").select(
        "entity_id",
        F.coalesce("beneficiaries", F.lit(0)).cast("bigint").alias("beneficiaries"),
        F.coalesce("companies", F.lit(0)).cast("bigint").alias("companies"),
    )


# ---------------------------------------------------------------- tenders


def extract_amounts_job(spark: SparkSession, base: str) -> DataFrame:
    """Every yuan amount in tender content."""
    return rec.extract_amounts(Tables(spark, base).tenders).select("tender_id", "amounts")


def extract_nested_parties_job(spark: SparkSession, base: str) -> DataFrame:
    """Buyers, winners and prices of the model extraction, linked to company ids."""
    t = Tables(spark, base)
    rows = rec.nested_parties(t.tenders.select("tender_id", "model_parse"))
    return rec.link_name_arrays(rows, "tender_id", ["buyers", "winners"], t.companies).select(
        "tender_id", "buyers", F.col("buyers_ids").alias("buyer_ids"), "winners",
        F.col("winners_ids").alias("winner_ids"), "winner_prices",
    )


def extract_listed_parties_job(spark: SparkSession, base: str) -> DataFrame:
    """Buyers and winners of the rule extraction, linked to company ids."""
    t = Tables(spark, base)
    rows = rec.listed_parties(t.tenders.select("tender_id", "rule_parse"))
    return rec.link_name_arrays(rows, "tender_id", ["buyers", "winners"], t.companies).select(
        "tender_id", "buyers", F.col("buyers_ids").alias("buyer_ids"), "winners", F.col("winners_ids").alias("winner_ids"),
    )


def link_company_names_job(spark: SparkSession, base: str) -> DataFrame:
    """Organisation holder names of filings resolved to company ids."""
    t = Tables(spark, base)
    names = t.listed_filings.where(F.col("holder_is_org") == "1").select(F.col("holder_name").alias("name")).distinct()
    return rec.link_company_names(names, "name", t.companies).select("name", "company_id")


def unprocessed_tenders_job(spark: SparkSession, base: str) -> DataFrame:
    """Live tender notices no extraction has processed yet."""
    t = Tables(spark, base)
    tenders = t.tenders
    done = [tenders.where(F.col("rule_parse").isNotNull() | F.col("model_parse").isNotNull())]
    return rec.unprocessed_rows(tenders.where(~F.col("deleted")), done, "tender_id").select("tender_id", "uuid")


def offload_content_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Tender rows with a pointer to their content, which is written to its own table
    in the new folder ``path`` (by default one below the shared checkpoint folder)."""
    rows, blobs = offload_content(Tables(spark, base).tenders, "tender_id", "content", "tender/")
    write_step(blobs, path or scratch_path(spark, "tender-content"))
    return rows.select("tender_id", "uuid", "title", "content_ref", "deleted")


def missing_content_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Live tenders whose stored content copy is absent or blank.  ``path`` is the folder
    that ``offload_content_job`` wrote the copies to; without one they are written first."""
    t = Tables(spark, base)
    if path is None:
        path = scratch_path(spark, "tender-content")
        offload_content_job(spark, base, path)
    blobs = spark.read.schema("tender_id bigint, content string").parquet(path)
    return rec.missing_content(t.tenders.where(~F.col("deleted")), blobs, "tender_id", "content").select("tender_id")


def merge_tenders_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """One merged record per tender from the notice and both extractions; its content is
    written to its own table in the new folder ``path`` (by default one below the
    shared checkpoint folder)."""
    t = Tables(spark, base)
    _, contents = offload_content(t.tenders, "tender_id", "content", "tender/")
    write_step(contents, path or scratch_path(spark, "tender-content"))
    return rec.merge_tenders(t.tenders, t.companies, t.area_codes)


def related_party_tenders_job(spark: SparkSession, base: str) -> DataFrame:
    """Buyers and winners of live tenders that are one company or under common control."""
    from stakeflow.plans.ownership import OwnershipInputs

    o = OwnershipInputs(spark, base)
    return rec.related_parties(rec.merge_tenders(o.t.tenders, o.t.companies, o.t.area_codes), o.t.companies, o.controllers)


# ---------------------------------------------------------------- patents


def patent_owners_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per live patent and valid owner company."""
    return rec.patent_owners(Tables(spark, base).patents)


def patent_facets_job(spark: SparkSession, base: str) -> DataFrame:
    """Per company and facet the patent counts per label."""
    t = Tables(spark, base)
    owners = rec.patent_owners(t.patents).withColumnRenamed("owner_id", "company_id")
    return rec.facet_counts(owners, "company_id", ["patent_type", "publish_year", "status_detail"], t.companies.select("company_id"))


def patent_year_type_stack_job(spark: SparkSession, base: str) -> DataFrame:
    """Per owner a histogram of patents by publish year and type."""
    owners = rec.patent_owners(Tables(spark, base).patents).withColumnRenamed("owner_id", "company_id")
    return rec.stacked_counts(owners, "company_id", "publish_year", "patent_type")


# ---------------------------------------------------------------- user tags and API log

AS_OF = dt.datetime(2025, 1, 1)
TAG_SPLIT = dt.datetime(2024, 7, 1)


def user_tags_job(spark: SparkSession, base: str) -> DataFrame:
    """Targeting tags of every user as of 2025-01-01."""
    return rec.user_tags(Tables(spark, base).user_actions, as_of=AS_OF)


def carry_forward_tags_job(spark: SparkSession, base: str) -> DataFrame:
    """Second-half tags upserted over first-half tags, nulls carried forward."""
    ua = Tables(spark, base).user_actions
    stored = rec.user_tags(ua, until=TAG_SPLIT)
    new = rec.user_tags(ua, since=TAG_SPLIT)
    return rec.carry_forward_tags(new, stored)


def normalize_api_log_job(spark: SparkSession, base: str) -> DataFrame:
    """API call records as named columns with request and response times."""
    t = Tables(spark, base)
    recs = t.topic_records.where(F.col("topic") == API_TOPIC).dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    return rec.normalize_api_log(recs)


def bill_api_calls_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Monthly statements of API use, kept in the folder ``path`` (by default a new one
    below the shared checkpoint folder).  The month of the last arrival is still open."""
    recs = Tables(spark, base).topic_records.where(F.col("topic") == API_TOPIC)
    calls = rec.normalize_api_log(recs.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]), keep=["arrived"])
    lines = materialize(bill.statement_lines(calls))
    month = lines.agg(F.max("bill_month")).first()[0] or ""
    return bill.issue_statements(lines, VersionStore(spark, path or scratch_path(spark, "statements")), month)


def refresh_user_tags_job(spark: SparkSession, base: str) -> DataFrame:
    """The user-tag table after a refresh every minute over the whole history."""
    from stakeflow.streaming.jobs import replay_user_tags

    return replay_user_tags(Tables(spark, base).user_actions)
