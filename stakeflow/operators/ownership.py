"""Ownership graph: holding edges, company flags, path expansion and look-through.

The share register is a directed weighted multigraph from a company to its
holders.  ``ownership_paths`` lists every upward path from every root at
once, one frontier-to-edge equi-join per level.  Many edges are stored
once in buckets by company, so only the frontier moves to them at each level; a
company with very many holders is spread over several buckets.  Each level is written to
the reliable checkpoint folder, which keeps the lineage short and lets a lost
executor resume from the last finished level.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.functions.entities import (
    as_company_key,
    is_entity_id,
    is_person_id,
    is_valid_name,
)
from stakeflow.functions.numbers import truncate
from stakeflow.runtime import bucketed_table, scratch_path, write_step

# Profile tag ids that mean a company is closed: 34-40, 43, 44, 46-49, 51-61, 67, 68.
CLOSED_TAG_IDS = (
    list(range(34, 41)) + [43, 44] + list(range(46, 50)) + list(range(51, 62)) + [67, 68]
)
# Register sources of listed companies (exchange register and exchange filings).
LISTED_SOURCES = [100, -100]
# Entity properties of partnerships.
PARTNERSHIP_PROPERTIES = [15, 16]

RATIO_TYPE = "decimal(13,12)"
WEIGHT_TYPE = "decimal(38,22)"
OUT_TYPE = "decimal(26,6)"
MIN_WEIGHT = Decimal("0.000001")
# Edges of one company that are stored together; a company with more gets several slices.
SLICE_EDGES = 10_000


def live_person_links(person_links: DataFrame) -> DataFrame:
    """One person id per (company, name id): the smallest of the live links."""
    return (
        person_links.where(~F.col("deleted") & F.col("person_id").isNotNull())
        .groupBy("company_id", "name_id")
        .agg(F.min("person_id").alias("person_id"))
    )


def resolve_person_ids(register: DataFrame, person_links: DataFrame) -> DataFrame:
    """Map person holders (holder_kind 1) to a person id through live links.

    A row without a live link falls back to its name id as text, with
    ``resolved`` false.
    """
    links = live_person_links(person_links)
    people = register.where((F.col("holder_kind") == 1) & F.col("holder_name_id").isNotNull())
    joined = people.join(
        links.withColumnRenamed("company_id", "l_company_id"),
        (people.company_id == F.col("l_company_id")) & (people.holder_name_id == links.name_id),
        "left",
    )
    return joined.select(
        "record_id",
        "company_id",
        "holder_name_id",
        F.coalesce("person_id", F.col("holder_name_id").cast("string")).alias("person_id"),
        F.col("person_id").isNotNull().alias("resolved"),
    )


def live_register(shareholders: DataFrame, year: int = 2024) -> DataFrame:
    """Current register rows of one reference year: not deleted and not history."""
    return shareholders.where(
        (F.col("ref_year") == year) & ~F.col("deleted") & ~F.col("is_history")
    )


def with_holder_ids(register: DataFrame, person_links: DataFrame) -> DataFrame:
    """Add ``holder_id``: the company id as text for companies, the linked person id
    for persons (null when unlinked), null for other holders.

    Only person rows take part in the link join, so the hot corporate holders
    and the null keys of other kinds never reach that shuffle.
    """
    links = live_person_links(person_links).select(
        F.col("company_id").alias("_l_company"),
        F.col("name_id").alias("_l_name"),
        F.col("person_id").alias("_l_person"),
    )
    persons = register.where(F.col("holder_kind") == 1)
    others = register.where(F.col("holder_kind").isNull() | (F.col("holder_kind") != 1))
    persons = persons.join(
        links,
        (persons.company_id == links._l_company) & (persons.holder_name_id == links._l_name),
        "left",
    ).select(*register.columns, F.col("_l_person").alias("holder_id"))
    others = others.select(
        *register.columns,
        F.when(F.col("holder_kind") == 2, F.col("holder_name_id").cast("string")).alias(
            "holder_id"
        ),
    )
    return persons.unionByName(others)


def holding_edges(shareholders: DataFrame, person_links: DataFrame, year: int = 2024) -> DataFrame:
    """Edges (company_id, holder_id, ratio) of the ownership graph.

    Ratios are absolute, null counts as 0 and ratios of 10 or more are
    dropped as unusable.  Parallel edges stay separate.
    """
    reg = with_holder_ids(live_register(shareholders, year), person_links)
    ratio = F.abs(F.coalesce(F.col("ratio"), F.lit(0)))
    return reg.where(ratio < 10).select(
        "company_id", "holder_id", ratio.cast(RATIO_TYPE).alias("ratio")
    )


def tag_flags(company_tags: DataFrame) -> DataFrame:
    """Per company with live tags: closed (a closed profile tag) and stop-listed."""
    live = company_tags.where(~F.col("deleted"))
    closed = (F.col("listing") == "profile_tag") & F.col("tag_id").isin(CLOSED_TAG_IDS)
    stop = F.col("listing") == "stop_list"
    return live.groupBy("company_id").agg(
        F.coalesce(F.max(closed), F.lit(False)).alias("is_closed"),
        F.coalesce(F.max(stop), F.lit(False)).alias("is_stop_listed"),
    )


def company_flags(companies: DataFrame, company_tags: DataFrame, shareholders: DataFrame) -> DataFrame:
    """Per company: closed, stop-listed, listed and partnership flags, never null."""
    tags = tag_flags(company_tags)
    listed = (
        shareholders.where(~F.col("deleted") & F.col("source").isin(LISTED_SOURCES))
        .select("company_id")
        .distinct()
        .withColumn("is_listed", F.lit(True))
    )
    base = companies.select("company_id", "entity_property")
    out = base.join(tags, "company_id", "left").join(listed, "company_id", "left")
    return out.select(
        "company_id",
        F.coalesce("is_closed", F.lit(False)).alias("is_closed"),
        F.coalesce("is_stop_listed", F.lit(False)).alias("is_stop_listed"),
        F.coalesce("is_listed", F.lit(False)).alias("is_listed"),
        F.coalesce(F.col("entity_property").isin(PARTNERSHIP_PROPERTIES), F.lit(False)).alias(
            "is_partnership"
        ),
    )


def path_roots(companies: DataFrame) -> DataFrame:
    """Companies that can root a path: a company row with a valid name."""
    return companies.where(is_valid_name("name") & (F.col("company_id") > 0)).select("company_id")


def annotate_edges(edges: DataFrame, flags: DataFrame, slice_edges: int = SLICE_EDGES) -> DataFrame:
    """Attach the holder facts that the expansion rules need to every edge.

    Holders with an invalid id and closed holders can never be recorded, so
    they are dropped here once instead of at every level.  Only company
    holders are joined with the node facts; persons and other ids have
    fixed facts, which keeps their null company key out of the shuffle.

    The edges of a company are dealt over slices of about ``slice_edges``:
    ``slice`` is the edge's own, ``slices`` counts those of its company and
    ``holder_slices`` those of its holder (0 when the holder has no edges).
    """
    sizes = edges.groupBy("company_id").agg(F.ceil(F.count(F.lit(1)) / slice_edges).cast("int").alias("slices"))
    nodes = (
        flags.select(F.col("company_id").alias("holder_key"), "is_closed", "is_stop_listed", F.lit(0).alias("holder_slices"))
        .unionByName(
            sizes.select(
                F.col("company_id").alias("holder_key"),
                F.lit(False).alias("is_closed"),
                F.lit(False).alias("is_stop_listed"),
                F.col("slices").alias("holder_slices"),
            )
        )
        .groupBy("holder_key")
        .agg(
            F.max("is_closed").alias("is_closed"),
            F.max("is_stop_listed").alias("is_stop_listed"),
            F.max("holder_slices").alias("holder_slices"),
        )
    )
    slices = F.coalesce("slices", F.lit(1))
    valid = (
        edges.where(is_entity_id("holder_id"))
        .join(sizes.where(F.col("slices") > 1), "company_id", "left")
        .select(
            "company_id",
            "holder_id",
            as_company_key("holder_id").alias("holder_key"),
            "ratio",
            slices.alias("slices"),
            F.pmod(F.xxhash64("holder_id"), slices).cast("int").alias("slice"),
        )
    )
    corp = valid.where(F.col("holder_key").isNotNull()).join(nodes, "holder_key", "left")
    corp = corp.where(~F.coalesce("is_closed", F.lit(False))).select(
        *valid.columns,
        F.coalesce("is_stop_listed", F.lit(False)).alias("stop"),
        F.lit(False).alias("person"),
        F.coalesce("holder_slices", F.lit(0)).alias("holder_slices"),
    )
    other = valid.where(F.col("holder_key").isNull()).select(
        *valid.columns,
        F.lit(False).alias("stop"),
        is_person_id("holder_id").alias("person"),
        F.lit(0).alias("holder_slices"),
    )
    return corp.unionByName(other)


def _every_slice(slices: Column) -> Column:
    """One row per slice of a path's last company, so the path meets all of its edges."""
    return F.explode(F.sequence(F.lit(0), slices - 1)).alias("last_slice")


def _times(weight: Column, ratio: Column) -> Column:
    """weight * ratio truncated to 22 places, exactly.

    decimal(24,22) * decimal(13,12) is exact as decimal(38,34).  Weights of 100
    or more (only dirty ratios above 1 produce them) are split into their
    integer part, whose product has 12 places, and their fraction, whose
    product is truncated; both fit decimal(37,22), so their sum is exact
    for weights below 10**14.
    """
    small = F.floor(weight.cast("decimal(24,22)") * ratio, F.lit(22)).cast(WEIGHT_TYPE)
    whole = F.floor(weight).cast("decimal(17,0)")
    frac = (weight - whole).cast("decimal(24,22)")
    large = (whole * ratio).cast("decimal(37,22)") + F.floor(frac * ratio, F.lit(22)).cast("decimal(37,22)")
    return F.when(weight < 100, small).otherwise(large.cast(WEIGHT_TYPE))


PATH_COLUMNS = ["company_id", "holder_id", "level", "nodes", "ratios", "weight", "is_end", "is_cycle"]


def ownership_paths(
    edges: DataFrame,
    flags: DataFrame,
    roots: DataFrame,
    min_weight: Decimal = MIN_WEIGHT,
    max_depth: int | None = None,
    slice_edges: int = SLICE_EDGES,
) -> DataFrame:
    """Every recorded upward path from each root.

    For each edge out of a path's last company the first matching rule wins:
    an invalid, closed or root holder, or a product below ``min_weight``, is
    skipped; a holder already on the path is recorded with weight 0 and ends
    the path (a cycle); a stop-listed holder or a person is recorded as an
    end; any other holder is recorded and extended, and is an end only when
    it has no edges at all.

    ``flags`` needs company_id, is_closed, is_stop_listed.  ``max_depth``
    raises instead of truncating when a path would grow longer.
    """
    with bucketed_table(annotate_edges(edges, flags, slice_edges), "edges", ["company_id", "slice"]) as stored:
        return _expand(stored, roots, min_weight, max_depth)


def next_edges(frontier: DataFrame, stored: DataFrame) -> DataFrame:
    """Every path of the frontier with each edge out of its last company.  Many
    edges lie in buckets of the join's keys and stay where they are."""
    return frontier.join(
        stored, (frontier["last"] == stored["company_id"]) & (frontier["last_slice"] == stored["slice"])
    )


def _expand(stored: DataFrame, roots: DataFrame, min_weight: Decimal, max_depth: int | None) -> DataFrame:
    spark = stored.sparkSession
    folder = scratch_path(spark, "paths")
    split = stored.where(F.col("slices") > 1).select("company_id", "slices").distinct()
    frontier = roots.join(split, "company_id", "left").select(
        F.col("company_id").alias("root"),
        F.col("company_id").alias("last"),
        F.array(F.col("company_id").cast("string")).alias("nodes"),
        F.array().cast(f"array<{RATIO_TYPE}>").alias("ratios"),
        F.lit(1).cast(WEIGHT_TYPE).alias("weight"),
        F.lit(0).alias("level"),
        _every_slice(F.coalesce("slices", F.lit(1))),
    )
    depth = 0
    while True:
        depth += 1
        j = next_edges(frontier, stored)
        product = _times(F.col("weight"), F.col("ratio"))
        j = j.select(
            "root", "nodes", "ratios", "level", "holder_id", "holder_key", "ratio",
            "stop", "person", "holder_slices", product.alias("product"),
        ).where(
            (F.col("holder_id") != F.col("root").cast("string"))
            & (F.col("product") >= F.lit(min_weight).cast(WEIGHT_TYPE))
        )
        cycle = F.array_contains("nodes", F.col("holder_id"))
        has_edges = F.col("holder_slices") > 0
        rec = j.select(
            F.col("root").alias("company_id"),
            "holder_id",
            (F.col("level") + 1).alias("level"),
            F.concat("nodes", F.array("holder_id")).alias("nodes"),
            F.concat("ratios", F.array("ratio")).alias("ratios"),
            F.when(cycle, F.lit(0).cast(WEIGHT_TYPE)).otherwise(F.col("product")).alias("weight"),
            (~cycle & (F.col("stop") | F.col("person") | ~has_edges)).alias("is_end"),
            cycle.alias("is_cycle"),
            (~cycle & ~F.col("stop") & ~F.col("person") & has_edges).alias("_extend"),
            "holder_key",
            "holder_slices",
        )
        rec, seen = write_step(rec, f"{folder}/hop={depth}", {"n_extend": F.count_if(F.col("_extend"))})
        if not seen["n_extend"]:
            break
        if max_depth is not None and depth >= max_depth:
            raise RuntimeError(f"ownership paths are deeper than max_depth={max_depth}")
        frontier = rec.where("_extend").select(
            F.col("company_id").alias("root"),
            F.col("holder_key").alias("last"),
            "nodes",
            "ratios",
            "weight",
            "level",
            _every_slice(F.col("holder_slices")),
        )
    # One scan over every level's files.
    return spark.read.parquet(folder).select(*PATH_COLUMNS)


def ownership_paths_from_tables(
    companies: DataFrame,
    shareholders: DataFrame,
    person_links: DataFrame,
    company_tags: DataFrame,
    year: int = 2024,
) -> DataFrame:
    edges = holding_edges(shareholders, person_links, year)
    return ownership_paths(edges, tag_flags(company_tags), path_roots(companies))


def entity_dimension(companies: DataFrame, persons: DataFrame) -> DataFrame:
    """Holders that may appear in look-through output: validly named companies and persons.

    Columns: holder_id, holder_kind ('company' or 'person'), name.
    """
    comp = companies.where(is_valid_name("name")).select(
        F.col("company_id").cast("string").alias("holder_id"),
        F.lit("company").alias("holder_kind"),
        "name",
    )
    pers = (
        persons.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.min("name").alias("name"))
        .select(F.col("person_id").alias("holder_id"), F.lit("person").alias("holder_kind"), "name")
    )
    return comp.unionByName(pers)


LOOK_THROUGH_COLUMNS = [
    "company_id", "holder_id", "holder_kind", "direct", "total", "bottleneck",
    "first_level", "last_level", "path_count", "is_end",
]


def summarize_paths(paths: DataFrame) -> DataFrame:
    """Exact per-(company, holder) sums and levels of the recorded paths."""
    return paths.groupBy("company_id", "holder_id").agg(
        F.sum("weight").alias("total_exact"),
        F.coalesce(F.sum(F.when(F.col("level") == 1, F.col("weight"))), F.lit(0)).alias(
            "direct_exact"
        ),
        F.max(F.array_min("ratios")).alias("bottleneck_exact"),
        F.min("level").alias("first_level"),
        F.max("level").alias("last_level"),
        F.count(F.lit(1)).alias("path_count"),
        F.max("is_end").alias("is_end"),
    )


def look_through(
    paths: DataFrame,
    companies: DataFrame,
    persons: DataFrame,
    max_first_level: int = 3,
    min_total: Decimal = Decimal("0.01"),
    roots: DataFrame | None = None,
) -> DataFrame:
    """One row per (company, holder) with direct, total and bottleneck ratios.

    A holder is kept when its first level is at most ``max_first_level`` or its
    exact total reaches ``min_total``, and only when it resolves to a validly
    named company or a person.  A valid root left without holders gets a self
    row (``roots`` restricts which roots get one).  Ratios are truncated to 6
    places.
    """
    summary = summarize_paths(paths).where(
        (F.col("first_level") <= max_first_level) | (F.col("total_exact") >= F.lit(min_total))
    )
    dim = entity_dimension(companies, persons).select("holder_id", "holder_kind")
    kept = summary.join(dim, "holder_id").select(
        "company_id",
        "holder_id",
        "holder_kind",
        truncate("direct_exact", 6, 26).alias("direct"),
        truncate("total_exact", 6, 26).alias("total"),
        truncate("bottleneck_exact", 6, 26).alias("bottleneck"),
        F.col("first_level").cast("int"),
        F.col("last_level").cast("int"),
        "path_count",
        "is_end",
    )
    one = F.lit(1).cast(OUT_TYPE)
    selves = (
        (path_roots(companies) if roots is None else roots.select("company_id"))
        .join(kept.select("company_id").distinct(), "company_id", "left_anti")
        .select(
            "company_id",
            F.col("company_id").cast("string").alias("holder_id"),
            F.lit("company").alias("holder_kind"),
            one.alias("direct"),
            one.alias("total"),
            one.alias("bottleneck"),
            F.lit(1).alias("first_level"),
            F.lit(1).alias("last_level"),
            F.lit(1).cast("bigint").alias("path_count"),
            F.lit(True).alias("is_end"),
        )
    )
    return kept.unionByName(selves)


def is_self_row(df: DataFrame) -> Column:
    return df["holder_id"] == df["company_id"].cast("string")


def control_bottleneck(paths: DataFrame) -> DataFrame:
    """Widest-path strength: max over a holder's paths of the smallest edge ratio."""
    return paths.groupBy("company_id", "holder_id").agg(
        truncate(F.max(F.array_min("ratios")), 6, 26).alias("bottleneck")
    )


def ranked_paths(paths: DataFrame) -> DataFrame:
    """Paths numbered per (company, holder): heaviest first, then shortest, then by
    nodes and ratios, so every tie has one order.  Only columns order them: texts made
    for it would travel with every path."""
    w = Window.partitionBy("company_id", "holder_id").orderBy(F.col("weight").desc(), "level", "nodes", "ratios")
    return paths.withColumn("rank", F.row_number().over(w))


def top_paths(paths: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest paths of each (company, holder) pair, with their rank.

    Each task keeps only its own ``k`` per pair before the shuffle, so the final
    ranking of a pair never meets all of its paths.
    """
    return (
        ranked_paths(paths)
        .where(F.col("rank") <= k)
        .select("company_id", "holder_id", F.col("rank").cast("int"), "nodes", "weight", "level", "ratios", "is_cycle")
    )


def holding_totals(look: DataFrame, paths: DataFrame, k: int = 11) -> DataFrame:
    """Direct, indirect (total - direct) and the first ``k`` heaviest paths per pair."""
    best = (
        top_paths(paths, k)
        .groupBy("company_id", "holder_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "nodes", "is_cycle"))).alias("kept")
        )
    )
    rows = look.where(~is_self_row(look)).join(best, ["company_id", "holder_id"], "left")
    kept = F.coalesce(F.col("kept"), F.array())
    return rows.select(
        "company_id",
        "holder_id",
        "direct",
        (F.col("total") - F.col("direct")).cast(OUT_TYPE).alias("indirect"),
        "total",
        F.transform(kept, lambda p: p["nodes"]).alias("top_paths"),
        F.size(kept).alias("kept_paths"),
        F.exists(kept, lambda p: p["is_cycle"]).alias("has_cycle"),
    )


# Credit-code prefixes of companies that may carry holder tags and controllers.
ELIGIBLE_PREFIXES = ["31", "91", "92", "93"]


def has_eligible_prefix(credit_code: Column) -> Column:
    return F.coalesce(F.substring(credit_code, 1, 2).isin(ELIGIBLE_PREFIXES), F.lit(False))


def holder_tags(
    look: DataFrame,
    companies: DataFrame,
    persons: DataFrame,
    flags: DataFrame,
    major: Decimal = Decimal("0.05"),
    controlling: Decimal = Decimal("0.50"),
) -> DataFrame:
    """Major holder (listed company, direct >= 5%) and controlling holder (direct >= 50%).

    Both need an eligible credit-code prefix and a non-partnership company.
    Rows naming the company itself, by id or by trimmed name, are dropped.
    """
    comp = companies.select(
        "company_id", F.col("name").alias("company_name"), "credit_code"
    ).join(flags.select("company_id", "is_listed", "is_partnership"), "company_id")
    names = entity_dimension(companies, persons).select("holder_id", F.col("name").alias("holder_name"))
    rows = look.join(comp, "company_id").join(names, "holder_id", "left")
    eligible = has_eligible_prefix(F.col("credit_code")) & ~F.col("is_partnership")
    is_major = eligible & F.col("is_listed") & (F.col("direct") >= F.lit(major))
    is_ctrl = eligible & (F.col("direct") >= F.lit(controlling))
    same_name = F.coalesce(F.trim("holder_name") == F.trim("company_name"), F.lit(False))
    return (
        rows.select(
            "company_id", "holder_id", "direct",
            is_major.alias("is_major"), is_ctrl.alias("is_controlling"), same_name.alias("_same"),
        )
        .where((F.col("is_major") | F.col("is_controlling")) & ~F.col("_same"))
        .where(F.col("holder_id") != F.col("company_id").cast("string"))
        .drop("_same")
    )


def path_documents(best_paths: DataFrame, look: DataFrame, companies: DataFrame, persons: DataFrame) -> DataFrame:
    """JSON evidence per (company, holder): its paths heaviest first.

    Each path is ``[summary, holder, edge, node, edge, ..., company]`` where the
    summary holds the path weight, nodes hold id, name and kind, and edges the
    percentage truncated to 4 places.  Only pairs of the look-through table take part.
    Their paths stay in place: names are looked up once per pair and node, and
    nothing but these ids travels for it.
    """
    pair = ["company_id", "holder_id"]
    names = entity_dimension(companies, persons).withColumnRenamed("holder_id", "node_id")
    kept = (
        best_paths.join(look.select(*pair), pair, "left_semi")
        .groupBy(*pair)
        .agg(F.sort_array(F.collect_list(F.struct("rank", "weight", "ratios", "nodes"))).alias("ps"))
    )
    nodes = kept.select(*pair, F.explode(F.array_distinct(F.flatten("ps.nodes"))).alias("node_id"))
    found = (
        nodes.join(names, "node_id")
        .groupBy(*pair)
        .agg(F.collect_list(F.struct("node_id", "name", "holder_kind")).alias("found"))
    )

    def pct(r: Column) -> Column:
        return truncate(r * 100, 4, 30).cast("string")

    nothing = F.lit(None).cast("string")

    def element(kind: str, node: Column | None = None, percent: Column = nothing) -> Column:
        id, name, holder_kind = (node["node_id"], node["name"], node["holder_kind"]) if node is not None else [nothing] * 3
        return F.struct(
            F.lit(kind).alias("type"), id.alias("id"), name.alias("name"), holder_kind.alias("kind"), percent.alias("percent")
        )

    def named(node: Column) -> Column:
        known = F.filter("found", lambda e: e["node_id"] == node)
        unknown = F.struct(node.alias("node_id"), nothing.alias("name"), nothing.alias("holder_kind"))
        return F.when(F.size(known) > 0, known).otherwise(F.array(unknown))

    def document(path: Column) -> Column:
        # From the holder down to the company: reverse node order, edges between them.
        ratios = path["ratios"]
        steps = F.transform(
            F.reverse(F.flatten(F.transform(path["nodes"], named))),
            lambda n, i: F.when(i == 0, F.array(element("node", n))).otherwise(
                F.array(element("edge", percent=pct(F.element_at(ratios, F.size(ratios) - i + 1))), element("node", n))
            ),
        )
        return F.concat(F.array(element("summary", percent=pct(path["weight"]))), F.flatten(steps))

    return kept.join(found, pair, "left").select(*pair, F.to_json(F.transform("ps", document)).alias("document"))
