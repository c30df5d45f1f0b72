"""Actual controllers, control ability, control evidence and control counts.

Controllers are decided per company by a cascade of rules.  Each rule is a
DataFrame over all companies at once; later rules only see companies that
earlier rules left without a controller (``left_anti`` between tiers).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.entities import is_entity_id, is_valid_name
from stakeflow.functions.numbers import truncate
from stakeflow.operators.ownership import (
    ELIGIBLE_PREFIXES,
    OUT_TYPE,
    PARTNERSHIP_PROPERTIES,
    is_self_row,
    ranked_paths,
)
from stakeflow.runtime import materialize

# Farmers' cooperatives: credit codes starting with this prefix.
COOPERATIVE_PREFIX = "93"
# Title words: a chair title contains 董事长 (chair) and none of 副董事长 (vice chair),
# 名誉董事长 (honorary chair) or 执行董事长 (executive chair); 执行董事 is executive director.
CHAIR = "董事长"
EXECUTIVE_DIRECTOR = "执行董事"
NOT_CHAIR = ["副董事长", "名誉董事长", "执行董事长"]


def _excluded(position: Column) -> Column:
    out = F.lit(False)
    for word in NOT_CHAIR:
        out = out | position.contains(word)
    return out


def is_chair(position: Column) -> Column:
    return F.coalesce(position.contains(CHAIR) & ~_excluded(position), F.lit(False))


def is_chair_or_executive(position: Column) -> Column:
    return F.coalesce(
        (position.contains(CHAIR) | position.contains(EXECUTIVE_DIRECTOR)) & ~_excluded(position),
        F.lit(False),
    )


def considered_companies(companies: DataFrame) -> DataFrame:
    """Validly named companies with an eligible credit-code prefix."""
    prefix = F.substring("credit_code", 1, 2)
    return companies.where(is_valid_name("name") & prefix.isin(ELIGIBLE_PREFIXES)).select(
        "company_id",
        prefix.alias("prefix"),
        F.coalesce(F.col("entity_property").isin(PARTNERSHIP_PROPERTIES), F.lit(False)).alias(
            "is_partnership"
        ),
    )


def valid_entities(companies: DataFrame, persons: DataFrame) -> DataFrame:
    """Ids of validly named companies (as text) and persons."""
    comp = companies.where(is_valid_name("name")).select(
        F.col("company_id").cast("string").alias("entity_id")
    )
    pers = persons.where(is_valid_name("name")).select(F.col("person_id").alias("entity_id"))
    return comp.unionByName(pers).distinct()


def current_officers(officers: DataFrame) -> DataFrame:
    return officers.where(~F.col("deleted") & ~F.col("is_history"))


CONTROLLER_COLUMNS = ["company_id", "controller_id", "ratio", "rule"]


def actual_controllers(
    look: DataFrame,
    companies: DataFrame,
    persons: DataFrame,
    officers: DataFrame,
    disclosed: DataFrame,
    threshold: Decimal = Decimal("0.30"),
    only: DataFrame | None = None,
) -> DataFrame:
    """Per company its actual controllers and the rule (1-4) that decided them.

    1. A company with any live disclosure takes its disclosed controllers that
       are validly named persons or companies, ratio = percent / 100; nothing
       else is tried.
    2. Otherwise the end holders with the largest total, if it is at least
       ``threshold``; a single one is the controller.
    3. Among tied candidates, companies qualify, and persons qualify in
       cooperatives or when they hold a chair or executive-director title.
    4. If nobody qualified and the company is not a cooperative: a
       partnership takes its legal representatives, others their chairs.

    ``only`` (company_id) restricts which companies are decided; entities are
    still validated against all companies and persons.
    """
    comps = considered_companies(companies)
    if only is not None:
        comps = comps.join(only.select("company_id"), "company_id", "left_semi")
    ents = valid_entities(companies, persons)
    live_disc = disclosed.where(~F.col("deleted"))
    disclosed_ids = live_disc.select("company_id").distinct()

    step1 = (
        live_disc.join(comps.select("company_id"), "company_id", "left_semi")
        .where(is_entity_id("controller_id"))
        .join(ents, live_disc.controller_id == ents.entity_id, "left_semi")
        .select(
            "company_id",
            "controller_id",
            F.coalesce(
                truncate(F.col("percent").try_cast("decimal(38,12)") / 100, 6, 26),
                F.lit(0).cast(OUT_TYPE),
            ).alias("ratio"),
            F.lit(1).alias("rule"),
        )
    )

    rest = comps.join(disclosed_ids, "company_id", "left_anti")
    holders = look.where(~is_self_row(look)).join(rest, "company_id")
    ends = holders.where("is_end")
    top = ends.groupBy("company_id").agg(F.max("total").alias("max_total"))
    cands = (
        ends.join(top, "company_id")
        .where((F.col("total") == F.col("max_total")) & (F.col("max_total") >= F.lit(threshold)))
    )
    n = cands.groupBy("company_id").agg(F.count(F.lit(1)).alias("n_cands"))
    # The rules below read the few candidates several times.
    cands = materialize(cands.join(n, "company_id"))
    step2 = cands.where(F.col("n_cands") == 1).select(
        "company_id", F.col("holder_id").alias("controller_id"), F.col("total").alias("ratio"), F.lit(2).alias("rule")
    )
    offs = current_officers(officers)
    titled = (
        offs.where(is_chair_or_executive(F.col("position")) & F.col("staff_id").isNotNull())
        .select("company_id", F.col("staff_id").alias("holder_id"))
        .distinct()
        .withColumn("_titled", F.lit(True))
    )
    ties = cands.where(F.col("n_cands") > 1).join(titled, ["company_id", "holder_id"], "left")
    qualifies = (
        (F.col("holder_kind") == "company")
        | (F.col("prefix") == COOPERATIVE_PREFIX)
        | F.coalesce("_titled", F.lit(False))
    )
    step3 = ties.where(qualifies).select(
        "company_id", F.col("holder_id").alias("controller_id"), F.col("total").alias("ratio"), F.lit(3).alias("rule")
    )
    decided = step2.select("company_id").unionByName(step3.select("company_id")).distinct()
    fallback = rest.where(F.col("prefix") != COOPERATIVE_PREFIX).join(decided, "company_id", "left_anti")
    people = offs.join(fallback, "company_id").where(
        F.when(F.col("is_partnership"), F.coalesce("is_legal_rep", F.lit(False))).otherwise(
            is_chair(F.col("position"))
        )
        & is_entity_id("staff_id")
    )
    people = people.join(ents, people.staff_id == ents.entity_id, "left_semi")
    totals = holders.select("company_id", F.col("holder_id").alias("staff_id"), "total")
    step4 = people.select("company_id", "staff_id").distinct().join(
        totals, ["company_id", "staff_id"], "left"
    ).select(
        "company_id",
        F.col("staff_id").alias("controller_id"),
        F.coalesce("total", F.lit(0).cast(OUT_TYPE)).alias("ratio"),
        F.lit(4).alias("rule"),
    )
    out = step1.unionByName(step2).unionByName(step3).unionByName(step4)
    return out.groupBy("company_id", "controller_id").agg(
        F.max("ratio").cast(OUT_TYPE).alias("ratio"), F.min("rule").alias("rule")
    )


def control_ability(
    look: DataFrame,
    controllers: DataFrame,
    paths: DataFrame,
    companies: DataFrame,
    disclosed: DataFrame,
    majority: Decimal = Decimal("0.50"),
    k: int = 10,
) -> DataFrame:
    """Non-controlling holders with control ability.

    Rule 5: a company holder with total >= ``majority`` that is not an end and
    lies on one of a controller's ``k`` heaviest paths.  Rule 6: any other
    remaining holder whose bottleneck is at least ``majority``.  Only companies
    decided by the holding rules (no live disclosure) take part, whether or not
    a controller was found.  Node membership is exact id equality.
    """
    comps = considered_companies(companies).join(
        disclosed.where(~F.col("deleted")).select("company_id").distinct(), "company_id", "left_anti"
    )
    ctrl = controllers.select("company_id", F.col("controller_id").alias("holder_id"))
    holders = (
        look.where(~is_self_row(look))
        .join(comps.select("company_id"), "company_id", "left_semi")
        .join(ctrl, ["company_id", "holder_id"], "left_anti")
    )
    ctrl_paths = paths.join(ctrl, ["company_id", "holder_id"], "left_semi")
    on_paths = (
        ranked_paths(ctrl_paths)
        .where(F.col("rank") <= k)
        .select("company_id", F.explode("nodes").alias("holder_id"))
        .distinct()
        .withColumn("_on_path", F.lit(True))
    )
    cand = holders.join(on_paths, ["company_id", "holder_id"], "left")
    rule5 = (
        (F.col("holder_kind") == "company")
        & (F.col("total") >= F.lit(majority))
        & ~F.col("is_end")
        & F.coalesce("_on_path", F.lit(False))
    )
    rule6 = F.col("bottleneck") >= F.lit(majority)
    return cand.where(rule5 | rule6).select(
        "company_id",
        "holder_id",
        "total",
        "bottleneck",
        F.when(rule5, 5).otherwise(6).alias("rule"),
        F.lit(False).alias("is_controller"),
    )


def control_counts(
    companies: DataFrame, persons: DataFrame, controllers: DataFrame, ability: DataFrame
) -> DataFrame:
    """Per company its number of controllers; per entity the companies it controls
    or can influence.  Entities without rows get 0."""
    entities = companies.select(F.col("company_id").cast("string").alias("entity_id")).unionByName(
        persons.where(F.col("person_id").isNotNull()).select(F.col("person_id").alias("entity_id"))
    ).distinct()
    per_company = controllers.groupBy(F.col("company_id").cast("string").alias("entity_id")).agg(
        F.count_distinct("controller_id").alias("controller_count")
    )
    rows = controllers.select("company_id", F.col("controller_id").alias("entity_id")).unionByName(
        ability.select("company_id", F.col("holder_id").alias("entity_id"))
    )
    per_entity = rows.groupBy("entity_id").agg(F.count_distinct("company_id").alias("control_count"))
    return entities.join(per_company, "entity_id", "left").join(per_entity, "entity_id", "left").select(
        "entity_id",
        F.coalesce("controller_count", F.lit(0)).cast("bigint").alias("controller_count"),
        F.coalesce("control_count", F.lit(0)).cast("bigint").alias("control_count"),
    )


def control_evidence(controllers: DataFrame, paths: DataFrame, k: int = 10) -> DataFrame:
    """Per controller: path count, reason (direct, indirect or both) and its ``k``
    heaviest paths as node lists and edge ratios, as JSON.

    Controllers decided by disclosure or by office (rules 1 and 4) that have
    no ownership path get one synthetic one-hop path carrying their ratio.
    """
    ctrl = controllers.select("company_id", F.col("controller_id").alias("holder_id"), "ratio", "rule")
    cp = paths.join(ctrl.select("company_id", "holder_id"), ["company_id", "holder_id"], "left_semi")
    stats = cp.groupBy("company_id", "holder_id").agg(
        F.count(F.lit(1)).alias("path_count"),
        F.max(F.col("level") == 1).alias("_direct"),
        F.max(F.col("level") > 1).alias("_indirect"),
    )
    best = (
        ranked_paths(cp)
        .where(F.col("rank") <= k)
        .groupBy("company_id", "holder_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank", "nodes", "ratios", F.col("weight").cast("string").alias("weight")))
            ).alias("top")
        )
    )
    rows = ctrl.join(stats, ["company_id", "holder_id"], "left").join(best, ["company_id", "holder_id"], "left")
    synthetic = F.array(
        F.struct(
            F.lit(1).alias("rank"),
            F.array(F.col("company_id").cast("string"), F.col("holder_id")).alias("nodes"),
            F.array(F.col("ratio").cast("decimal(13,12)")).alias("ratios"),
            F.col("ratio").cast("string").alias("weight"),
        )
    )
    has_paths = F.col("path_count").isNotNull()
    reason = (
        F.when(F.col("_direct") & F.col("_indirect"), "both")
        .when(F.col("_direct"), "direct")
        .when(F.col("_indirect"), "indirect")
        .otherwise("direct")
    )
    return rows.select(
        "company_id",
        F.col("holder_id").alias("controller_id"),
        "rule",
        F.when(has_paths, F.col("path_count")).otherwise(F.lit(1)).cast("bigint").alias("path_count"),
        reason.alias("reason"),
        F.to_json(F.when(has_paths, F.col("top")).otherwise(synthetic)).alias("paths"),
    )
