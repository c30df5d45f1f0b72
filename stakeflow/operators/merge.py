"""Keyed merges of change events and snapshots into tables.

Parquet tables are not updated in place: every operator here returns the new
table as a DataFrame, and a writer stores it as a new version.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.operators.changes import DELETE, EVENT_ORDER, UPDATE, current_image, positive_id


def cast_text(c: Column, dtype: str) -> Column:
    """Change-image text to a column type; bad values become null.

    Booleans are ``1``/``0``; timestamps ``yyyy-MM-dd HH:mm:ss``.
    """
    if dtype == "boolean":
        return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))
    if dtype in ("string",):
        return c
    return c.try_cast(dtype)


def keyed_events(
    events: DataFrame, key: str | Callable[[Column], Column], key_type: str = "bigint", free_old_keys: bool = True
) -> DataFrame:
    """Events with ``_key``: the table key of the current image.  For events of several
    tables ``key`` may be a function from an image to its key.

    With ``free_old_keys`` an UPDATE whose before image names another key also
    yields a DELETE of that old key at the same position in the order, so a
    moved row leaves nothing behind.  Merges that only take images in must
    turn it off, or the move would hide the old key's own last image.  One pass over the events: each event explodes into its
    one or two keyed entries.
    """
    key_of = key if callable(key) else lambda image: image[key].try_cast(key_type)
    cur_key, old_key = key_of(current_image()), key_of(F.col("before"))
    moved = (F.col("op") == UPDATE) & old_key.isNotNull() & ~old_key.eqNullSafe(key_of(F.col("after")))
    entries = F.array(
        F.struct(cur_key.alias("k"), F.col("op").alias("o")),
        F.when(moved, F.struct(old_key.alias("k"), F.lit(DELETE).alias("o"))),
    )
    if not free_old_keys:
        return events.withColumn("_key", cur_key).where(F.col("_key").isNotNull())
    others = [c for c in events.columns if c != "op"]
    return (
        events.select(*others, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_e"))
        .select(*others, F.col("_e.o").alias("op"), F.col("_e.k").alias("_key"))
        .where(F.col("_key").isNotNull())
        .select(*events.columns, "_key")
    )


def latest_events(events: DataFrame, key_col: str = "_key") -> DataFrame:
    """The last event of every key by (ts_ms, topic, partition, offset, pos).

    One partial-and-final aggregation; no window sort over all events.
    """
    payload = F.struct(*[F.col(c) for c in events.columns if c != key_col])
    order = F.struct(*[F.col(c) for c in EVENT_ORDER])
    return (
        events.groupBy(key_col)
        .agg(F.max_by(payload, order).alias("_e"))
        .select(key_col, "_e.*")
    )


def image_row(schema: list[tuple[str, str]], image: Column = None) -> list[Column]:
    image = F.col("after") if image is None else image
    return [cast_text(image[name], dtype).alias(name) for name, dtype in schema]


def apply_changes(target: DataFrame, events: DataFrame, key: str, schema: list[tuple[str, str]]) -> DataFrame:
    """Mirror a table: the last event of each key wins, DELETE removes the key,
    any other event replaces the row with its after image cast to ``schema``.
    Keys without events keep their stored rows.

    One full outer join of the stored rows with the last event per key.
    """
    return _merge_latest(target, latest_events(keyed_events(events, key)), key, schema, deletes=True)


def upsert_rows(target: DataFrame, events: DataFrame, key: str, schema: list[tuple[str, str]]) -> DataFrame:
    """Replace whole rows by key with the latest INSERT or UPDATE image.

    A key whose last event is a DELETE keeps its stored row: deletes are not
    applied by this operator.
    """
    latest = latest_events(keyed_events(events, key, free_old_keys=False))
    return _merge_latest(target, latest, key, schema, deletes=False)


def _merge_latest(target: DataFrame, latest: DataFrame, key: str, schema: list[tuple[str, str]], deletes: bool) -> DataFrame:
    names = [n for n, _ in schema]
    stored = target.select(*names).withColumn("_stored", F.lit(True))
    ev = latest.select(F.col("_key").alias(key), F.col("op").alias("_op"), F.col("after").alias("_after"))
    both = stored.join(ev, key, "full")
    has_event = F.col("_op").isNotNull()
    is_delete = F.col("_op") == DELETE
    take_image = has_event & ~is_delete
    cols = [F.col(key)] + [
        F.when(take_image, cast_text(F.col("_after")[n], t)).otherwise(F.col(n)).alias(n) for n, t in schema if n != key
    ]
    keep = F.col("_stored").isNotNull() | take_image
    if deletes:
        keep = keep & ~(has_event & is_delete)
    else:
        keep = keep & ~(is_delete & F.col("_stored").isNull())
    return both.where(keep).select(*cols)


def merge_columns(
    target: DataFrame,
    events: DataFrame,
    key: str,
    schema: list[tuple[str, str]],
    listed: list[str],
    new_row_columns: list[str] = ("updated_at",),
) -> DataFrame:
    """Column-wise merge of the latest non-DELETE image per key.

    On a match the listed columns take the image value, even null or missing;
    the other columns keep their stored values.  A new key takes the listed
    columns and ``new_row_columns`` from the image, the rest null.  A marker
    column tells matched keys from new ones, so a new null still overwrites.
    """
    images = events.where(F.col("op") != DELETE)
    latest = latest_events(keyed_events(images, key, free_old_keys=False)).select(
        F.col("_key").alias(key), F.lit(True).alias("_img"), F.col("after").alias("_after")
    )
    stored = target.select(*[n for n, _ in schema]).withColumn("_stored", F.lit(True))
    both = stored.join(latest, key, "full")
    cols = []
    for name, dtype in schema:
        if name == key:
            cols.append(F.col(key))
            continue
        from_img = cast_text(F.col("_after")[name], dtype)
        if name in listed:
            val = F.when(F.col("_img").isNotNull(), from_img).otherwise(F.col(name))
        elif name in new_row_columns:
            val = F.when(F.col("_stored").isNull(), from_img).otherwise(F.col(name))
        else:
            val = F.col(name)
        cols.append(val.alias(name))
    return both.select(*cols)


def insert_missing(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Add rows whose key is absent from the target; existing rows win."""
    new = rows.join(target.select(key), key, "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def replace_groups(target: DataFrame, rows: DataFrame, dirty: DataFrame, key: str) -> DataFrame:
    """Delete every target row of each dirty key and insert the recomputed rows.

    Deleting by dirty key (not by recomputed key) means a dirty key that
    recomputes to nothing ends up empty.
    """
    keys = dirty.select(key).distinct()
    kept = target.join(keys, key, "left_anti").select(*target.columns)
    fresh = rows.join(keys, key, "left_semi").select(*target.columns)
    return kept.unionByName(fresh)


def upsert_cells(
    start: DataFrame, events: DataFrame, key: str, reverse_key: bool = True
) -> DataFrame:
    """Wide-column upsert: ``start`` has (row_key, cells); each event names cells.

    Events are applied in order; a named cell takes its new text, and a
    value that is null or the text ``null`` in any case leaves the cell
    present without a value.  Unnamed cells survive; new keys add rows.
    """
    def row_key(c: Column) -> Column:
        return F.reverse(c) if reverse_key else c

    stored = start.select("row_key", F.explode("cells").alias("cell", "value")).select(
        "row_key", "cell", "value", F.lit(0).alias("_src"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("ts_ms", "bigint"), ("topic", "string"), ("kafka_partition", "int"), ("kafka_offset", "bigint"), ("pos", "int")]],
    )
    ev = events.where(F.col("op") != DELETE)
    ev = ev.select(
        row_key(F.col("after")[key]).alias("row_key"),
        F.explode(F.map_filter("after", lambda k, v: k != key)).alias("cell", "value"),
        F.lit(1).alias("_src"),
        *EVENT_ORDER,
    ).where(F.col("row_key").isNotNull())
    ev = ev.withColumn("value", F.when(F.lower(F.col("value")) == "null", F.lit(None)).otherwise(F.col("value")))
    cells = stored.unionByName(ev)
    order = F.struct("_src", *[F.col(c) for c in EVENT_ORDER])
    latest = cells.groupBy("row_key", "cell").agg(F.max_by("value", order).alias("value"))
    return latest.groupBy("row_key").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("cell", "value")))).alias("cells")
    )


def cells_of(df: DataFrame, key: str, reverse_key: bool = True) -> DataFrame:
    """Table rows as (row_key, cells): every non-key column as text, nulls omitted."""
    pairs = []
    for name, dtype in df.dtypes:
        if name == key:
            continue
        text = F.date_format(F.col(name), "yyyy-MM-dd HH:mm:ss") if dtype.startswith("timestamp") else F.col(name).cast("string")
        pairs.append(F.struct(F.lit(name).alias("k"), text.alias("v")))
    rk = F.col(key).cast("string")
    return df.select(
        (F.reverse(rk) if reverse_key else rk).alias("row_key"),
        F.map_from_entries(
            F.transform(F.filter(F.array(*pairs), lambda p: p["v"].isNotNull()), lambda p: F.struct(p["k"], p["v"]))
        ).alias("cells"),
    )


def read_cells(table: DataFrame, keys: DataFrame, key: str, reverse_key: bool = True) -> DataFrame:
    """Look up rows by key and render each as a JSON object of its cells."""
    rk = F.col(key).cast("string")
    wanted = keys.select(key, (F.reverse(rk) if reverse_key else rk).alias("row_key")).distinct()
    return wanted.join(table, "row_key").select(key, F.to_json("cells").alias("json"))


def row_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Null-safe whole-row set difference both ways, as deletes and inserts."""
    old_d, new_d = old.distinct(), new.select(*old.columns).distinct()
    return old_d.exceptAll(new_d).withColumn("op", F.lit("delete")).unionByName(
        new_d.exceptAll(old_d).withColumn("op", F.lit("insert"))
    )


def snapshot_changes(baseline: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Keyed diff: keys missing from ``current`` are deletes (baseline values);
    new or changed rows are upserts (current values).  Null equals null."""
    cols = [c for c in current.columns if c != key]
    b = baseline.select(key, F.struct(*cols).alias("_b"))
    c = current.select(key, F.struct(*cols).alias("_c"))
    j = b.join(c, key, "full").where(~F.col("_b").eqNullSafe(F.col("_c")))
    return j.select(
        key,
        F.when(F.col("_c").isNull(), "delete").otherwise("upsert").alias("op"),
        *[F.when(F.col("_c").isNull(), F.col("_b")[x]).otherwise(F.col("_c")[x]).alias(x) for x in cols],
    )


def union_keys(sources: list[DataFrame], key: str) -> DataFrame:
    """Distinct keys over several sources with the number of sources naming each."""
    tagged = [s.select(key).distinct().withColumn("_src", F.lit(i)) for i, s in enumerate(sources)]
    allk = tagged[0]
    for t in tagged[1:]:
        allk = allk.unionByName(t)
    return allk.groupBy(key).agg(F.count_distinct("_src").cast("int").alias("sources"))


def roll_forward(df: DataFrame, keys: list[str], from_year: int, to_year: int,
                 year_col: str = "ref_year", id_col: str = "record_id", live: Column | None = None) -> DataFrame:
    """Copy ``from_year`` rows to ``to_year`` where ``to_year`` has no row for the key.

    The copy takes the values of the smallest id per key, the new year and a
    null id (a fresh surrogate is the writer's business).
    """
    target = df.where(F.col(year_col) == to_year)
    src = df.where(F.col(year_col) == from_year)
    if live is not None:
        src = src.where(live)
    first = src.groupBy(*keys).agg(F.min_by(F.struct(*df.columns), F.col(id_col)).alias("_r")).select("_r.*")
    # Null equals null here: a holding without a holder id isn't copied twice either.
    there = target.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    copies = first.join(there, reduce(lambda a, b: a & b, same), "left_anti")
    copies = copies.withColumn(year_col, F.lit(to_year)).withColumn(id_col, F.lit(None).cast("bigint"))
    return target.unionByName(copies.select(*df.columns))


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column], flag: str | None = None) -> DataFrame:
    """Bulk correction: assign new values where ``condition`` holds; optionally flag them."""
    out = df.withColumn("_cond", F.coalesce(condition, F.lit(False)))
    out = out.withColumns(
        {name: F.when(F.col("_cond"), value).otherwise(F.col(name)) for name, value in assignments.items()}
    )
    if flag:
        return out.withColumnRenamed("_cond", flag)
    return out.drop("_cond")


__all__ = [
    "apply_changes", "cast_text", "cells_of", "insert_missing", "keyed_events", "latest_events",
    "merge_columns", "positive_id", "read_cells", "replace_groups", "roll_forward", "row_diff",
    "snapshot_changes", "union_keys", "update_where", "upsert_cells", "upsert_rows",
]
