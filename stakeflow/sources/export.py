"""Writers and readers of stores: typed Parquet export, line files, JDBC copies,
sharded and partitioned tables, CSV and catalog queries.

Paths, URLs and table names are always arguments; nothing here names a
particular folder or server.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.functions.numbers import truncate
from stakeflow.operators.changes import current_image

# ---------------------------------------------------------------- typed export

_INTEGER_TYPES = {"tinyint", "smallint", "mediumint", "int", "integer", "bigint"}


def export_type(source_type: str) -> str:
    """Target type of a source column type.

    A whole-word integer type becomes bigint, ``bigint unsigned`` becomes
    decimal(20,0), a decimal keeps precision and scale, everything else is
    text.  Type names are matched as whole words, so ``point`` stays text.
    """
    t = source_type.strip().lower()
    words = re.findall(r"[a-z]+", t)
    if words[:2] == ["bigint", "unsigned"]:
        return "decimal(20,0)"
    if words and words[0] in _INTEGER_TYPES:
        return "bigint"
    m = re.match(r"decimal\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)", t)
    if m:
        return f"decimal({m.group(1)},{m.group(2)})"
    return "string"


def typed_value(text: Column, target: str) -> Column:
    if target == "string":
        return text
    m = re.match(r"decimal\((\d+),(\d+)\)", target)
    if m:
        p, s = int(m.group(1)), int(m.group(2))
        wide = text.try_cast("decimal(38,18)") if s <= 18 else text.try_cast(f"decimal(38,{s})")
        return truncate(wide, s, 38).try_cast(target)
    return F.when(text.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(text).try_cast(target))


def typed_images(events: DataFrame, source_types: dict[str, str], keep: list[str]) -> DataFrame:
    """The current image of every event cast by its source column types.

    Unknown image columns are ignored and bad values become null.
    """
    img = current_image()
    cols = [typed_value(img[name], export_type(t)).alias(name) for name, t in source_types.items()]
    return events.select(*keep, *cols)


def export_typed(df: DataFrame, path: str, table: str | None = None) -> None:
    """Write typed rows as Parquet to a new folder and, when ``table`` is given,
    register it in the catalog.  A table of an earlier export turns to the new
    folder; its old files stay."""
    df.write.parquet(path)
    if not table:
        return
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)


# ---------------------------------------------------------------- line files

def export_lines(df: DataFrame, path: str, fmt: str = "json", mode: str = "append") -> None:
    """Append rows as JSON lines (null fields omitted), CSV with a header or text lines.

    For ``text`` the frame must have exactly one string column.
    """
    w = df.write.mode(mode)
    if fmt == "json":
        w.json(path)
    elif fmt == "csv":
        w.option("header", "true").csv(path)
    elif fmt == "text":
        w.text(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_lines(spark: SparkSession, path: str, schema: str, fmt: str = "json") -> DataFrame:
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    if fmt == "csv":
        return spark.read.schema(schema).option("header", "true").csv(path)
    raise ValueError(f"unknown format {fmt!r}")


# ---------------------------------------------------------------- CSV with inferred types

def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line and inferred column types; empty fields read as null
    and surrounding white space inside fields is kept."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


# ---------------------------------------------------------------- JDBC

def copy_table(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict | None = None) -> None:
    """Truncate-and-reload a relational table in batches of ``batch_size`` rows."""
    w = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", batch_size)
    )
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def read_jdbc_partitioned(
    spark: SparkSession, url: str, table: str, key: str, span: int = 1_000_000, properties: dict | None = None
) -> DataFrame:
    """Read a table in parallel id ranges.

    The smallest and largest key are probed first; ``(max - min) // span + 1``
    ranges of about ``span`` ids are then read by separate tasks.  Spark's
    first and last ranges are open-ended, so no row falls off an edge.  The
    key is quoted as an ANSI identifier, as Spark's writer creates it.
    """
    opts = {"url": url, **(properties or {})}
    probe = (
        spark.read.format("jdbc").options(**opts)
        .option("query", f'SELECT MIN("{key}") AS lo, MAX("{key}") AS hi FROM {table}')
        .load()
        .first()
    )
    lo, hi = probe[0], probe[1]
    reader = spark.read.format("jdbc").options(**opts).option("dbtable", table)
    if lo is None:
        return reader.load()
    parts = int((hi - lo) // span + 1)
    return (
        reader.option("partitionColumn", key)
        .option("lowerBound", int(lo))
        .option("upperBound", int(hi) + 1)
        .option("numPartitions", parts)
        .load()
    )


# ---------------------------------------------------------------- catalog

def read_sharded(spark: SparkSession, name_pattern: str, database: str | None = None) -> DataFrame:
    """Every catalog table whose whole name matches ``name_pattern``, unioned by
    column name (missing columns null) with a ``source_table`` column."""
    rx = re.compile(name_pattern)
    tables = sorted(t.name for t in spark.catalog.listTables(database) if rx.fullmatch(t.name))
    if not tables:
        raise ValueError(f"no table matches {name_pattern!r}")
    out = None
    for name in tables:
        df = spark.table(name if database is None else f"{database}.{name}").withColumn("source_table", F.lit(name))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def run_query(spark: SparkSession, sql: str, args: dict | None = None, as_json: bool = False) -> DataFrame:
    """Run user SQL with named parameters (``:pt``); optionally one JSON text per row."""
    df = spark.sql(sql, args=args or {})
    if as_json:
        return df.select(F.to_json(F.struct("*")).alias("json"))
    return df


# ---------------------------------------------------------------- partitioned and sharded tables

def write_sharded(df: DataFrame, key: str, shards: int, path: str, mode: str = "overwrite") -> None:
    """Route rows to shard ``key mod shards``, one folder per shard.

    Readers that filter on ``shard`` read only that folder (partition pruning).
    Rows are gathered by shard to keep files few, and a large shard is split
    over several tasks.
    """
    (
        df.withColumn("shard", F.pmod(F.col(key), F.lit(shards)).cast("int"))
        .hint("rebalance", F.col("shard"))
        .write.mode(mode)
        .partitionBy("shard")
        .parquet(path)
    )


def write_snapshot(df: DataFrame, path: str, pt: str, partition_col: str = "pt") -> None:
    """Overwrite one daily partition; the other days stay untouched.

    The day's own folder is written, so a day without rows becomes empty
    instead of keeping its old ones.
    """
    df.drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={pt}")


def promote_snapshot(spark: SparkSession, path: str, day: str, base: str = "base", partition_col: str = "pt") -> None:
    """Copy one day's partition to the baseline partition, replacing only the baseline.

    The day is read through a new, unique staging copy first so the write
    never reads the folder it replaces.
    """
    from stakeflow.runtime import materialize

    rows = materialize(spark.read.parquet(path).where(F.col(partition_col) == day).drop(partition_col))
    write_snapshot(rows, path, base, partition_col)


def offload_content(df: DataFrame, key: str, column: str, prefix: str) -> tuple[DataFrame, DataFrame]:
    """Split a large text column off: rows get a pointer ``prefix || key`` when the
    text is non-blank; the blob table holds (key, text) for exactly those rows."""
    present = F.coalesce(F.trim(F.regexp_replace(F.col(column), r"\s", " ")) != "", F.lit(False))
    rows = df.withColumn(
        f"{column}_ref", F.when(present, F.concat(F.lit(prefix), F.col(key).cast("string")))
    ).drop(column)
    blobs = df.where(present).select(key, column)
    return rows, blobs


def load_with_receipt(df: DataFrame, path: str, target: str, pt: str, partition_col: str = "pt") -> DataFrame:
    """Load ``df`` into partition ``pt`` of ``target`` and return its receipt row.

    The row count is observed while writing (no second pass).  If the write
    fails the exception propagates and no success receipt exists.
    """
    from pyspark.sql import Observation

    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_snapshot(observed, path, pt, partition_col)
    n = obs.get["rows"]
    spark = df.sparkSession
    return spark.createDataFrame(
        [(target, pt, "success", int(n))], "target string, pt string, status string, row_count bigint"
    )


def write_graph_csv(df: DataFrame, path: str, element_col: str = "element") -> None:
    """Write graph rows as unquoted CSV, one folder per element kind (nodes, edges,
    companies, persons).  The rows must already be free of delimiters, quotes and
    white space (see ``stakeflow.functions.text.strip_for_csv``)."""
    (
        df.write.option("header", "true")
        .option("quote", "")
        .option("escape", "")
        .partitionBy(element_col)
        .csv(path)
    )
