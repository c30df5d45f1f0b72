"""Record enrichment: tenders, patents, user tags and the API call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.entities import is_company_id
from stakeflow.functions.json import parse_struct, parse_text_map
from stakeflow.functions.times import millis_to_text, wall_time

NONE_TEXT = "无"
OTHER_STATUS = "其他"
BLANK = r"(?U)^\s*$"


def is_blank(c: Column) -> Column:
    """Null or only white space (any Unicode space)."""
    return F.coalesce(c.rlike(BLANK), F.lit(True))


def valid_party(c: Column) -> Column:
    """A party name that is not null, not blank after trimming and not exactly 无."""
    return c.isNotNull() & ~c.rlike(BLANK) & (c != NONE_TEXT)


# ---------------------------------------------------------------- names to ids

def company_name_index(companies: DataFrame) -> DataFrame:
    """Exact company name to its smallest company id."""
    return (
        companies.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("company_id").cast("string").alias("linked_id"))
    )


def link_company_names(df: DataFrame, name_col: str, companies: DataFrame) -> DataFrame:
    """Add ``company_id`` (text): the smallest id of a company with exactly this
    name, or the empty string."""
    idx = company_name_index(companies).withColumnRenamed("name", name_col)
    return df.join(idx, name_col, "left").withColumn(
        "company_id", F.coalesce("linked_id", F.lit(""))
    ).drop("linked_id")


def link_name_arrays(df: DataFrame, key: str, arrays: list[str], companies: DataFrame) -> DataFrame:
    """For each array of names add a parallel array ``<name>_ids`` of linked ids.

    The names of all arrays are exploded with their position, joined once with
    the name index and gathered back in order, so linking is a distributed join
    rather than a lookup per name.  Rows that share a key are linked by their own
    names.
    """

    def listed(arr: str) -> Column:
        return F.transform(arr, lambda name, i: F.struct(F.lit(arr).alias("which"), i.alias("pos"), name.alias("name")))

    def ids(arr: str) -> Column:
        found = F.transform(F.filter("_ids", lambda e: e["which"] == arr), lambda e: e["id"])
        return F.coalesce(found, F.array().cast("array<string>"))

    row = F.struct(key, *arrays)
    entry = F.struct("which", "pos", F.coalesce("linked_id", F.lit("")).alias("id"))
    linked = (
        df.select(F.col(key).alias("_key"), F.xxhash64(row).alias("_row"), F.inline(F.concat(*map(listed, arrays))))
        .join(company_name_index(companies), "name", "left")
        .groupBy("_key", "_row")
        .agg(F.sort_array(F.collect_set(entry)).alias("_ids"))
    )
    out = df.join(linked, df[key].eqNullSafe(F.col("_key")) & (F.xxhash64(row) == F.col("_row")), "left")
    return out.select(*df.columns, *[ids(arr).alias(f"{arr}_ids") for arr in arrays])


# ---------------------------------------------------------------- tender extractions

MODEL_SCHEMA = (
    "category string, subcategory string, province_name string, city_name string, "
    "parties array<struct<action:array<struct<client:array<struct<name:string>>,"
    "supplier:struct<entity:array<struct<name:string,price:string>>>>>>>"
)
RULE_SCHEMA = (
    "category string, subcategory string, province string, city string, "
    "buyers array<string>, winners array<string>"
)


def _keep_names(arr: Column) -> Column:
    return F.filter(F.coalesce(arr, F.array().cast("array<string>")), valid_party)


NO_NAMES = "array<string>"


def model_parties(m: Column) -> tuple[Column, Column, Column]:
    """Buyers, winners and winner prices of a parsed model extraction, in document order.

    Missing paths give empty arrays.  Prices skip blanks, so they need not line
    up with winners.
    """
    actions = F.flatten(F.transform(F.coalesce(m["parties"], F.array()), lambda p: F.coalesce(p["action"], F.array())))
    buyers = F.flatten(F.transform(actions, lambda a: F.transform(F.coalesce(a["client"], F.array()), lambda c: c["name"])))
    entities = F.flatten(F.transform(actions, lambda a: F.coalesce(a["supplier"]["entity"], F.array())))
    prices = F.filter(F.transform(entities, lambda e: e["price"]), lambda p: p.isNotNull() & ~p.rlike(BLANK))
    winners = F.transform(entities, lambda e: e["name"])
    return _keep_names(buyers), _keep_names(winners), F.coalesce(prices, F.array().cast(NO_NAMES))


def rule_parties(r: Column) -> tuple[Column, Column]:
    """Buyers (split on 、) and winners (split on ;) of a parsed rule extraction,
    without white space around them, in order, with invalid names dropped."""

    def split_all(arr: Column, sep: str) -> Column:
        parts = F.flatten(F.transform(F.coalesce(arr, F.array().cast(NO_NAMES)), lambda x: F.split(F.coalesce(x, F.lit("")), sep)))
        return _keep_names(F.transform(parts, lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", "")))

    return split_all(r["buyers"], "、"), split_all(r["winners"], ";")


def nested_parties(df: DataFrame, col: str = "model_parse") -> DataFrame:
    """``model_parties`` of a table; rows whose extraction does not parse as JSON are dropped."""
    rows = df.select("*", parse_struct(F.col(col), MODEL_SCHEMA).alias("_m")).where(F.col("_m").isNotNull())
    buyers, winners, prices = model_parties(F.col("_m"))
    return rows.withColumns({"buyers": buyers, "winners": winners, "winner_prices": prices}).drop("_m")


def listed_parties(df: DataFrame, col: str = "rule_parse") -> DataFrame:
    """``rule_parties`` of a table; rows whose extraction does not parse as JSON are dropped."""
    rows = df.select("*", parse_struct(F.col(col), RULE_SCHEMA).alias("_r")).where(F.col("_r").isNotNull())
    buyers, winners = rule_parties(F.col("_r"))
    return rows.withColumns({"buyers": buyers, "winners": winners}).drop("_r")


def extract_amounts(df: DataFrame, col: str = "content") -> DataFrame:
    from stakeflow.functions.text import extract_amounts as amounts

    return df.where(F.col(col).isNotNull()).withColumn("amounts", amounts(F.col(col)))


def unprocessed_rows(source: DataFrame, done: list[DataFrame], key: str) -> DataFrame:
    """Source rows whose key is in none of the outcome tables."""
    keys = done[0].select(key)
    for d in done[1:]:
        keys = keys.unionByName(d.select(key))
    return source.join(keys, key, "left_anti")


def missing_content(source: DataFrame, blobs: DataFrame, key: str, column: str) -> DataFrame:
    """Source rows whose stored copy is absent, null or only white space."""
    good = blobs.where(~is_blank(F.col(column))).select(key)
    return source.join(good, key, "left_anti")


def map_area_codes(df: DataFrame, col: str, areas: DataFrame, code_col: str = "code", name_col: str = "name") -> DataFrame:
    """Area name to code and the code back to its name, from a caller-supplied dictionary.

    Whether the dictionary is broadcast is left to the planner's size check.
    """
    dic = areas.select(F.col(name_col).alias("_name"), F.col(code_col).alias("_code"))
    out = df.join(dic, df[col] == dic["_name"], "left").withColumnRenamed("_code", f"{col}_code").drop("_name")
    back = areas.select(F.col(code_col).alias("_code2"), F.col(name_col).alias(f"{col}_back"))
    return out.join(back, out[f"{col}_code"] == back["_code2"], "left").drop("_code2")


def area_index(areas: DataFrame) -> DataFrame:
    """Area name (without white space around it) to all its codes and the areas above them."""
    name = F.regexp_replace("area_name", r"(?U)^\s+|\s+$", "")
    return (
        areas.where(~is_blank(F.col("area_name"))).groupBy(name.alias("_name"))
        .agg(F.sort_array(F.collect_set(F.struct("area_code", "parent_code"))).alias("_codes"))
    )


def with_area_codes(df: DataFrame, areas: DataFrame, province: str = "province", city: str = "city") -> DataFrame:
    """Add ``province_code`` and ``city_code`` as text, empty where a name is unknown.

    Of several areas with one name a province without an area above it comes
    first, and a city that lies in the province; then the smallest code.
    """
    index = area_index(areas)
    out = df
    for name in (province, city):
        found = index.select(F.col("_name").alias(name), F.col("_codes").alias(f"_{name}"))
        out = out.join(found, name, "left")

    def first(codes: Column, wanted) -> Column:
        return F.coalesce(F.get(F.filter(codes, wanted), F.lit(0)), F.get(codes, F.lit(0)))["area_code"]

    out = out.withColumn("_top", first(F.col(f"_{province}"), lambda x: x["parent_code"].isNull()))
    below = first(F.col(f"_{city}"), lambda x: x["parent_code"] == F.col("_top"))
    code = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    return out.withColumns({"province_code": code(F.col("_top")), "city_code": code(below)}).drop("_top", f"_{province}", f"_{city}")


TENDER_COLUMNS = [
    "tender_id", "uuid", "title", "link", "tender_type", "publish_time", "category", "subcategory", "province_code",
    "city_code", "buyers", "winners", "winner_prices", "content_ref", "deleted",
]


def merge_tenders(base: DataFrame, companies: DataFrame, areas: DataFrame) -> DataFrame:
    """One tender record from the notice and its two extractions.

    Field by field a valid model value beats the rule-based one (blank, 无 and
    empty lists are invalid); unset text becomes the empty string and zero dates
    null.  Parties carry the id of the company with their name, or the empty
    string; provinces and cities become area codes.  Content is left as a pointer
    to where ``offload_content`` stores it.  Notices marked deleted keep their
    record and the mark.
    """
    parsed = base.select(
        "*", parse_struct(F.col("model_parse"), MODEL_SCHEMA).alias("_m"), parse_struct(F.col("rule_parse"), RULE_SCHEMA).alias("_r")
    )
    m_buyers, m_winners, prices = model_parties(F.col("_m"))
    r_buyers, r_winners = rule_parties(F.col("_r"))

    def pick(mv: str, rv: str) -> Column:
        return F.coalesce(*[F.when(valid_party(F.col(x)), F.col(x)) for x in (mv, rv)], F.lit(""))

    def pick_list(mv: Column, rv: Column) -> Column:
        return F.when(F.size(mv) > 0, mv).otherwise(rv)

    rows = parsed.select(
        "tender_id", "uuid", "title", "link", "tender_type",
        F.when(~F.col("publish_time").startswith("0000-00-00"), F.col("publish_time")).alias("publish_time"),
        pick("_m.category", "_r.category").alias("category"),
        pick("_m.subcategory", "_r.subcategory").alias("subcategory"),
        pick("_m.province_name", "_r.province").alias("province"),
        pick("_m.city_name", "_r.city").alias("city"),
        pick_list(m_buyers, r_buyers).alias("buyers"),
        pick_list(m_winners, r_winners).alias("winners"),
        prices.alias("winner_prices"),
        F.when(~is_blank(F.col("content")), F.concat(F.lit("tender/"), F.col("tender_id").cast("string"))).alias("content_ref"),
        "deleted",
    )
    linked = with_area_codes(link_name_arrays(rows, "tender_id", ["buyers", "winners"], companies), areas)
    for side in ("buyers", "winners"):
        linked = linked.withColumn(
            side, F.transform(F.arrays_zip(F.col(f"{side}_ids").alias("company_id"), F.col(side).alias("name")), lambda p: p)
        )
    return linked.select(*TENDER_COLUMNS)


def related_parties(tenders: DataFrame, companies: DataFrame, controllers: DataFrame) -> DataFrame:
    """Each tender's pairs of a buyer and a winner with the ids that stand behind both.

    ``tenders`` are merged records.  A company's circle is its own id and the ids
    of its actual controllers; ``shared`` holds what the circles of buyer and winner
    have in common, so one company on both sides, control of one by the other and a
    common controller all count.  Parties without an id and repeated ones are left out.
    """
    ids = lambda side: F.array_distinct(F.filter(F.transform(side, lambda p: p["company_id"]), lambda i: i != ""))
    pairs = (
        tenders.where(~F.col("deleted"))
        .select("tender_id", ids("buyers").alias("_buyers"), ids("winners").alias("_winners"))
        .where((F.size("_buyers") > 0) & (F.size("_winners") > 0))
        .select("tender_id", F.explode("_buyers").alias("buyer_id"), "_winners")
        .select("tender_id", "buyer_id", F.explode("_winners").alias("winner_id"))
    )
    behind = controllers.groupBy("company_id").agg(F.collect_set("controller_id").alias("_behind"))
    own_id = F.col("company_id").cast("string")
    circles = companies.select("company_id", "name").join(behind, "company_id", "left").select(
        own_id.alias("id"), "name", F.array_union(F.array(own_id), F.coalesce("_behind", F.array().cast("array<string>"))).alias("circle")
    )
    for side in ("buyer", "winner"):
        circle = circles.select(
            F.col("id").alias(f"{side}_id"), F.col("name").alias(f"{side}_name"), F.col("circle").alias(f"_{side}")
        )
        pairs = pairs.join(circle, f"{side}_id")
    shared = F.array_sort(F.array_intersect("_buyer", "_winner"))
    return pairs.select(
        "tender_id", "buyer_id", "winner_id", "buyer_name", "winner_name", shared.alias("shared"), (F.size(shared) > 0).alias("related")
    )


# ---------------------------------------------------------------- patents

def patent_owners(patents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per patent and distinct valid owner company id, with a live detail.

    ``keep`` names further columns to carry along."""
    more = keep or []
    live = patents.where(
        ~F.col("deleted") & F.col("detail_id").isNotNull() & ~F.col("detail_deleted") & F.col("detail_status").isNotNull()
    )
    parts = live.select(
        "patent_id", "patent_type", "publish_year", "status_detail", "detail_status", *more,
        F.explode(
            F.array_distinct(
                F.transform(F.filter(F.transform(F.split("owner_ids", ";"), lambda x: F.trim(x)), is_company_id), lambda x: x.cast("bigint"))
            )
        ).alias("owner_id"),
    )
    return parts.select(
        "patent_id",
        "owner_id",
        "patent_type",
        F.coalesce("publish_year", F.lit("0")).alias("publish_year"),
        F.when(is_blank(F.col("status_detail")), F.lit(OTHER_STATUS)).otherwise(F.col("status_detail")).alias("status_detail"),
        "detail_status",
        *more,
    )


def facet_counts(rows: DataFrame, key: str, facets: list[str], all_keys: DataFrame) -> DataFrame:
    """Per key and facet a list of ``{label, num}`` sorted by label; no rows gives []."""
    long = rows.select(
        key, "patent_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("label")) for f in facets])).alias("_f"),
    ).select(key, "patent_id", "_f.facet", "_f.label").where(F.col("label").isNotNull())
    counts = long.groupBy(key, "facet", "label").agg(F.count_distinct("patent_id").alias("num"))
    lists = counts.groupBy(key, "facet").agg(F.sort_array(F.collect_list(F.struct("label", "num"))).alias("counts"))
    grid = all_keys.select(key, F.explode(F.array(*[F.lit(f) for f in facets])).alias("facet"))
    return grid.join(lists, [key, "facet"], "left").select(
        key, "facet", F.coalesce("counts", F.array().cast("array<struct<label:string,num:bigint>>")).alias("counts")
    )


def stacked_counts(rows: DataFrame, key: str, outer: str, inner: str) -> DataFrame:
    """Two-level histogram ``{label, num, stack: [{label, num}]}`` per key, both
    levels sorted by label; null inner labels count in the outer total only."""
    o = rows.groupBy(key, outer).agg(F.count_distinct("patent_id").alias("num"))
    i = (
        rows.where(F.col(inner).isNotNull())
        .groupBy(key, outer, inner)
        .agg(F.count_distinct("patent_id").alias("num"))
        .groupBy(key, outer)
        .agg(F.sort_array(F.collect_list(F.struct(F.col(inner).cast("string").alias("label"), "num"))).alias("stack"))
    )
    both = o.join(i, [key, outer], "left").select(
        key,
        F.struct(
            F.col(outer).cast("string").alias("label"),
            "num",
            F.coalesce("stack", F.array().cast("array<struct<label:string,num:bigint>>")).alias("stack"),
        ).alias("e"),
    )
    return both.groupBy(key).agg(F.sort_array(F.collect_list("e")).alias("stack"))


# ---------------------------------------------------------------- user tags

TAG_COLUMNS = ["paid_a", "paid_b", "unpaid_a", "unpaid_b", "first_paywall"]
# SKU bands of the order tags and the paywall impression event.
BAND_A = (50, 70)
BAND_B = (71, 73)
PAYWALL_EVENT = "paywall_show"
PAID, CANCELLED = 1, -10


def tag_times() -> dict[str, Column]:
    """For each tag, the time at which an action sets it, else null."""
    order = F.col("action") == "order"
    paid = order & (F.col("order_status") == PAID) & (F.col("amount") > 0)
    unpaid = order & F.col("order_status").isNotNull() & ~F.col("order_status").isin(PAID, CANCELLED)
    in_a = F.col("sku_id").between(*BAND_A)
    in_b = F.col("sku_id").between(*BAND_B)
    show = (F.col("action") == "impression") & (F.col("event_name") == PAYWALL_EVENT)
    rules = [paid & in_a, paid & in_b, unpaid & in_a, unpaid & in_b, show]
    return {tag: F.when(rule, F.col("created")) for tag, rule in zip(TAG_COLUMNS, rules)}


def user_tags(actions: DataFrame, as_of=None, since=None, until=None, keys: list[str] | None = None) -> DataFrame:
    """Per user: latest paid and unpaid order times in bands a and b and the first
    paywall impression, over rows updated in the given window.

    One grouped aggregation; a very active user is pre-aggregated per task
    before the shuffle.
    """
    rows = actions
    if as_of is not None:
        rows = rows.where(F.col("updated") <= wall_time(as_of))
    if since is not None:
        rows = rows.where(F.col("updated") >= wall_time(since))
    if until is not None:
        rows = rows.where(F.col("updated") < wall_time(until))
    tags = rows.groupBy(*(keys or ["user_id"])).agg(
        *[(F.min if tag == "first_paywall" else F.max)(time).alias(tag) for tag, time in tag_times().items()]
    )
    any_tag = F.lit(False)
    for c in TAG_COLUMNS:
        any_tag = any_tag | F.col(c).isNotNull()
    return tags.where(any_tag)


def carry_forward_tags(new: DataFrame, stored: DataFrame, key: str = "user_id", columns=TAG_COLUMNS) -> DataFrame:
    """Upsert new tags, filling each null tag from the stored row of the user."""
    s = stored.select(key, *[F.col(c).alias(f"_s_{c}") for c in columns])
    j = new.join(s, key, "full")
    return j.select(key, *[F.coalesce(F.col(c), F.col(f"_s_{c}")).alias(c) for c in columns])


# ---------------------------------------------------------------- API call log

API_FIELDS = [
    ("orgName", "org_name"), ("orderCode", "order_code"), ("token", "token"),
    ("interfaceId", "interface_id"), ("interfaceName", "interface_name"),
    ("billingRules", "billing_rules"), ("requestIp", "request_ip"), ("cost", "cost"),
    ("errorCode", "error_code"), ("errorMessage", "error_message"),
    ("chargeStatus", "charge_status"), ("returnStatus", "return_status"), ("params", "params"),
]
NO_DATE = "0000-00-00"


def normalize_api_log(records: DataFrame, offset_hours: int = 8, keep: list[str] | None = None) -> DataFrame:
    """API call records as named text columns with request and response times
    (epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.SSS`` at the offset) and the
    request date, ``0000-00-00`` when the request time is unusable.  ``keep`` names
    columns of the records to carry along."""
    keep = keep or []
    m = parse_text_map(F.col("record_value"))
    rows = records.select("kafka_partition", "kafka_offset", *keep, m.alias("_m")).where(F.col("_m").isNotNull())
    req = millis_to_text(F.col("_m")["requestTimestamp"].try_cast("bigint"), offset_hours)
    resp = millis_to_text(F.col("_m")["responseTimestamp"].try_cast("bigint"), offset_hours)
    return rows.select(
        "kafka_partition", "kafka_offset",
        *[F.col("_m")[src].alias(dst) for src, dst in API_FIELDS],
        req.alias("request_time"),
        resp.alias("response_time"),
        F.coalesce(F.substring(req, 1, 10), F.lit(NO_DATE)).alias("request_date"),
        *keep,
    )
