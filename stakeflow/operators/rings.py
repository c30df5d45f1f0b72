"""Rings of companies that hold each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.operators.ownership import live_register
from stakeflow.runtime import materialize, scratch_path, write_step


def corporate_stakes(shareholders: DataFrame, year: int = 2024) -> DataFrame:
    """Live stakes of companies in companies: (parent, child, ratio), the ratio above 0 and below 10."""
    ratio = F.abs("ratio")
    return (
        live_register(shareholders, year)
        .where((F.col("holder_kind") == 2) & F.col("holder_name_id").isNotNull() & (ratio > 0) & (ratio < 10))
        .select(F.col("holder_name_id").alias("parent"), F.col("company_id").alias("child"), ratio.alias("ratio"))
    )


def circular_holdings(stakes: DataFrame) -> DataFrame:
    """Companies that hold themselves through others or directly, with their ring.

    ``ring_id`` is the smallest company id of the ring and ``held_inside`` the sum of
    all stakes that members of the ring, the company itself included, have in it.
    """
    stakes = materialize(stakes)
    links = stakes.select("parent", "child").distinct()
    members = rings(links.where("parent != child"))
    alone = (
        links.where("parent = child")
        .select(F.col("child").alias("company_id"), F.col("child").alias("ring_id"))
        .join(members, "company_id", "left_anti")
    )
    members = materialize(members.unionByName(alone))
    sizes = members.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_size"))
    holders = members.select(F.col("company_id").alias("parent"), "ring_id")
    return (
        stakes.join(members.withColumnRenamed("company_id", "child"), "child")
        .join(holders, ["parent", "ring_id"])
        .groupBy(F.col("child").alias("company_id"), "ring_id")
        .agg(F.sum("ratio").cast("decimal(38,12)").alias("held_inside"))
        .join(sizes, "ring_id")
        .select("company_id", "ring_id", "ring_size", "held_inside")
    )


def rings(links: DataFrame) -> DataFrame:
    """Strongly connected groups of two or more companies as (company_id, ring_id).

    Companies that no ring can pass through are peeled off first; few remain.
    Then every company learns the smallest id that reaches it.  A ring lies within
    the companies of one such id, and those that lead back to that id form its
    ring.  What is left over is searched again.  Every step is a join over all
    companies at once and is written, so plans stay short.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, "rings")
    found = spark.createDataFrame([], "company_id bigint, ring_id bigint")
    schema = found.schema
    write_step(found, f"{folder}/search=0")
    search = 0
    while True:
        search += 1
        links = _peel(links)
        if links is None:
            break
        first = _smallest_origin(links)
        links = (
            links.join(first.withColumnRenamed("company_id", "parent"), "parent")
            .join(first.withColumnRenamed("company_id", "child"), ["child", "ring_id"])
            .select("parent", "child", "ring_id")
        )
        links = materialize(links)
        members = write_step(_leading_back(links, first.where("company_id = ring_id")), f"{folder}/search={search}")
        links = _without(_without(links, members, "parent"), members, "child").select("parent", "child")
    found = spark.read.schema(schema).parquet(folder)
    several = found.groupBy("ring_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return found.join(several, "ring_id", "left_semi").select("company_id", "ring_id")


def _without(links: DataFrame, members: DataFrame, end: str) -> DataFrame:
    return links.join(members.select(F.col("company_id").alias(end)), end, "left_anti")


def _peel(links: DataFrame) -> DataFrame | None:
    """Drop links from companies nobody holds and links to companies that hold
    nobody until none is left of either; None if no link remains."""
    links, seen = materialize(links, {"n": F.count(F.lit(1))})
    while seen["n"]:
        before = seen["n"]
        held = links.select(F.col("child").alias("parent")).distinct()
        holding = links.select(F.col("parent").alias("child")).distinct()
        kept = links.join(held, "parent", "left_semi").join(holding, "child", "left_semi").select("parent", "child")
        links, seen = materialize(kept, {"n": F.count(F.lit(1))})
        if seen["n"] == before:
            return links
    return None


def _smallest_origin(links: DataFrame) -> DataFrame:
    """(company_id, ring_id): the smallest company id from which links lead to each company."""
    ends = links.select(F.explode(F.array("parent", "child")).alias("company_id")).distinct()
    origin = materialize(ends.select("company_id", F.col("company_id").alias("ring_id"), F.lit(True).alias("_new")))
    while True:
        offers = (
            origin.where("_new").join(links, F.col("company_id") == F.col("parent"))
            .groupBy(F.col("child").alias("company_id")).agg(F.min("ring_id").alias("_offer"))
        )
        lower = F.coalesce(F.col("_offer") < F.col("ring_id"), F.lit(False))
        step = origin.join(offers, "company_id", "left").select(
            "company_id", F.least("ring_id", "_offer").alias("ring_id"), lower.alias("_new")
        )
        origin, seen = materialize(step, {"n": F.count_if(F.col("_new"))})
        if not seen["n"]:
            return origin.select("company_id", "ring_id")


def _leading_back(links: DataFrame, heads: DataFrame) -> DataFrame:
    """The heads and all companies from which links of the same ring_id lead to them."""
    spark = links.sparkSession
    folder = scratch_path(spark, "leading-back")
    frontier = write_step(heads.select("company_id", "ring_id"), f"{folder}/hop=0")
    schema = frontier.schema
    hop = 0
    while True:
        hop += 1
        visited = spark.read.schema(schema).parquet(folder)
        back = (
            frontier.withColumnRenamed("company_id", "child").join(links, ["child", "ring_id"])
            .select(F.col("parent").alias("company_id"), "ring_id").distinct()
            .join(visited, ["company_id", "ring_id"], "left_anti")
        )
        frontier, seen = write_step(back, f"{folder}/hop={hop}", {"n": F.count(F.lit(1))})
        if not seen["n"]:
            return spark.read.schema(schema).parquet(folder).select("company_id", "ring_id")
