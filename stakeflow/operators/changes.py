"""Change-data capture: decode change messages into row events and derive from them.

A change event is ``(db, table_name, op, ts_ms, before, after)`` with the
row images as ``map<string,string>``; ``op`` is INSERT, UPDATE or DELETE.
Events keep their log coordinates ``(topic, kafka_partition, kafka_offset,
pos)``, which give every event of a key a total order together with
``ts_ms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.json import parse_text_map, quote_numbers
from stakeflow.functions.times import wall_time_from_seconds

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"
OPS = [INSERT, UPDATE, DELETE]
def empty_map():
    return F.create_map().cast("map<string,string>")

COORDS = ["topic", "kafka_partition", "kafka_offset"]
EVENT_ORDER = ["ts_ms", "topic", "kafka_partition", "kafka_offset", "pos"]

CANAL_SCHEMA = (
    "data array<map<string,string>>, database string, es string, isDdl boolean, "
    "old array<map<string,string>>, table string, type string"
)
DEBEZIUM_SCHEMA = (
    "before map<string,string>, after map<string,string>, "
    "source struct<db:string,table:string,ts_ms:string>, op string, ts_ms string"
)


def distinct_records(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Records of the given topics, a replayed (topic, partition, offset) counted once."""
    if topics:
        records = records.where(F.col("topic").isin(topics))
    return records.dropDuplicates(COORDS)


def _parsed(records: DataFrame, schema: str) -> DataFrame:
    """The records' coordinates and their JSON message ``m``.

    The message comes out of an ``explode``, as Spark would otherwise parse the text
    again for every condition on ``m``.
    """
    message = F.from_json(quote_numbers(F.col("record_value")), schema)
    return records.select(*COORDS, F.explode(F.array(message)).alias("m"))


def decode_canal(records: DataFrame) -> DataFrame:
    """Canal JSON messages to one event per element of ``data``.

    DDL, malformed messages and types other than INSERT, UPDATE and DELETE
    yield nothing.  An UPDATE's before image is ``data[i]`` with every key
    present in ``old[i]`` replaced by its old value, null included.
    """
    msgs = _parsed(records, CANAL_SCHEMA).where(
        F.col("m").isNotNull()
        & ~F.coalesce(F.col("m.isDdl"), F.lit(False))
        & F.col("m.type").isin(OPS)
    )
    rows = msgs.select(
        *COORDS,
        F.col("m.database").alias("db"),
        F.col("m.table").alias("table_name"),
        F.col("m.type").alias("op"),
        F.col("m.es").try_cast("bigint").alias("ts_ms"),
        F.col("m.old").alias("old"),
        F.posexplode("m.data").alias("pos", "row"),
    )
    # A message may list fewer before images than rows; then nothing is known to have changed.
    old_i = F.try_element_at(F.col("old"), F.col("pos") + 1)
    overlaid = F.transform_values(
        "row",
        lambda k, v: F.when(F.coalesce(F.map_contains_key(old_i, k), F.lit(False)), old_i[k]).otherwise(v),
    )
    op = F.col("op")
    before = F.when(op == INSERT, empty_map()).when(op == DELETE, F.col("row")).otherwise(overlaid)
    after = F.when(op == DELETE, empty_map()).otherwise(F.col("row"))
    return rows.where(F.col("row").isNotNull()).select(
        *COORDS,
        "pos",
        "db",
        "table_name",
        "op",
        "ts_ms",
        # Unpacked from an array so that later conditions don't build the images anew for each key.
        F.inline(F.array(F.struct(before.alias("before"), after.alias("after")))),
    )


# Debezium operation codes: create and snapshot read are inserts.
DEBEZIUM_OPS = {"c": INSERT, "r": INSERT, "u": UPDATE, "d": DELETE}


def decode_debezium(records: DataFrame) -> DataFrame:
    """Debezium records to one event each, with db, table and commit time from ``source``.

    Images are maps of each field's JSON text (numbers as written); a
    missing or null image is an empty map, so an update with a null before
    image is kept.
    """
    op = F.lit(None).cast("string")
    for code, name in DEBEZIUM_OPS.items():
        op = F.when(F.col("m.op") == code, F.lit(name)).otherwise(op)
    return (
        _parsed(records, DEBEZIUM_SCHEMA)
        .where(F.col("m").isNotNull())
        .select(
            *COORDS,
            F.col("m.source.db").alias("db"),
            F.col("m.source.table").alias("table_name"),
            op.alias("op"),
            F.col("m.source.ts_ms").try_cast("bigint").alias("ts_ms"),
            F.coalesce(F.col("m.before"), empty_map()).alias("before"),
            F.coalesce(F.col("m.after"), empty_map()).alias("after"),
        )
        .where(F.col("op").isNotNull())
    )


def json_as_changes(records: DataFrame) -> DataFrame:
    """Plain JSON object records as INSERT events of their top-level fields."""
    after = parse_text_map(F.col("record_value"))
    return (
        records.select(*COORDS, after.alias("after"))
        .where(F.col("after").isNotNull())
        .select(
            *COORDS,
            F.lit(INSERT).alias("op"),
            F.lit(0).cast("bigint").alias("ts_ms"),
            empty_map().alias("before"),
            "after",
        )
    )


def current_image(op: Column | None = None) -> Column:
    """The before image for DELETE, the after image otherwise."""
    op = F.col("op") if op is None else op
    return F.when(op == DELETE, F.col("before")).otherwise(F.col("after"))


def normalize_change_times(
    changes: DataFrame,
    date_fields: tuple[str, ...] = ("publish_date",),
    millis_fields: tuple[str, ...] = ("updated_at",),
    instant_fields: tuple[str, ...] = ("created_at",),
    instant_offset_hours: int = 8,
) -> DataFrame:
    """Typed time fields of both images to wall-clock text.

    Epoch days become ``yyyy-MM-dd``; epoch milliseconds become UTC
    ``yyyy-MM-dd HH:mm:ss``; ISO instants become the same at the given offset.
    Fractions of a second are dropped and unparsable values become null.
    """

    def fix(k: Column, v: Column) -> Column:
        days = F.date_format(F.date_from_unix_date(v.try_cast("int")), "yyyy-MM-dd")
        millis = v.try_cast("bigint")
        from_millis = F.date_format(
            wall_time_from_seconds(F.floor(millis / 1000)), "yyyy-MM-dd HH:mm:ss"
        )
        instant = F.unix_seconds(F.try_to_timestamp(v))
        from_instant = F.date_format(
            wall_time_from_seconds(instant, instant_offset_hours), "yyyy-MM-dd HH:mm:ss"
        )
        return (
            F.when(k.isin(list(date_fields)), days)
            .when(k.isin(list(millis_fields)), from_millis)
            .when(k.isin(list(instant_fields)), from_instant)
            .otherwise(v)
        )

    return changes.withColumn("before", F.transform_values("before", fix)).withColumn(
        "after", F.transform_values("after", fix)
    )


def changed_keys(op: Column, before: Column, after: Column) -> Column:
    """Sorted names of changed columns: all for INSERT (after) and DELETE (before);
    for UPDATE the keys of after whose value differs null-safely, a key missing
    from before counting as a difference."""
    diff = F.filter(
        F.map_keys(after),
        lambda k: ~F.coalesce(F.map_contains_key(before, k), F.lit(False))
        | ~before[k].eqNullSafe(after[k]),
    )
    return F.array_sort(
        F.when(op == INSERT, F.map_keys(after)).when(op == DELETE, F.map_keys(before)).otherwise(diff)
    )


def changed_columns(changes: DataFrame) -> DataFrame:
    return changes.withColumn("changed", changed_keys(F.col("op"), F.col("before"), F.col("after")))


def drop_touch_updates(changes: DataFrame, touch_columns: tuple[str, ...] = ("updated_at",)) -> DataFrame:
    """Drop UPDATEs whose changed columns are exactly the touch columns.

    An UPDATE with no changed column at all is kept.
    """
    changed = changed_keys(F.col("op"), F.col("before"), F.col("after"))
    touch = F.array_sort(F.array(*[F.lit(c) for c in touch_columns]))
    return changes.where((F.col("op") != UPDATE) | (changed != touch))


def encode_canal(changes: DataFrame) -> DataFrame:
    """One Canal JSON message per event; ``old`` holds the before values of the
    changed columns of an UPDATE and is null otherwise."""
    op = F.col("op")
    changed = changed_keys(op, F.col("before"), F.col("after"))
    old = F.when(
        op == UPDATE,
        F.array(F.map_from_arrays(changed, F.transform(changed, lambda k: F.col("before")[k]))),
    )
    message = F.struct(
        F.col("db").alias("database"),
        F.col("table_name").alias("table"),
        op.alias("type"),
        F.col("ts_ms").alias("es"),
        F.lit(False).alias("isDdl"),
        F.array(current_image()).alias("data"),
        old.alias("old"),
    )
    return changes.select(*COORDS, F.to_json(message, {"ignoreNullFields": "false"}).alias("message"))


def positive_id(c: Column) -> Column:
    """The text as a bigint when it is a positive integer, else null."""
    return F.when(c.rlike("^[0-9]+$") & (c.try_cast("bigint") > 0), c.try_cast("bigint"))


def affected_keys(changes: DataFrame, key_by_table: dict[str, str], out: str = "company_id") -> DataFrame:
    """Distinct keys named by either image of the events of the listed tables.

    A row moved from one key to another dirties both.  Values that are null
    or not positive integers are skipped; other tables are ignored.  One pass
    over the events, whatever the number of tables.
    """
    before = F.lit(None).cast("string")
    after = F.lit(None).cast("string")
    for table, key in key_by_table.items():
        hit = F.col("table_name") == table
        before = F.when(hit, F.col("before")[key]).otherwise(before)
        after = F.when(hit, F.col("after")[key]).otherwise(after)
    keys = changes.where(F.col("table_name").isin(list(key_by_table))).select(
        F.explode(F.array(before, after)).alias("_v")
    )
    return keys.select(positive_id(F.col("_v")).alias(out)).where(F.col(out).isNotNull()).distinct()


def change_audit(changes: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Metadata-only log: the commit time at a fixed offset, to seconds and to milliseconds."""
    wall = wall_time_from_seconds(F.col("ts_ms") / 1000, offset_hours)
    return changes.select(
        *COORDS,
        "pos",
        "db",
        "table_name",
        "op",
        F.date_format(wall, "yyyy-MM-dd HH:mm:ss").alias("commit_time"),
        F.date_format(wall, "yyyy-MM-dd HH:mm:ss.SSS").alias("commit_time_ms"),
    )


def route_changes(changes: DataFrame, keys_by_table: dict[str, str]) -> DataFrame:
    """Events of the routed tables with their route, action (upsert or delete)
    and the table key from the current image; other tables are dropped."""
    key = F.lit(None).cast("string")
    for table, col in keys_by_table.items():
        key = F.when(F.col("table_name") == table, current_image()[col]).otherwise(key)
    return changes.where(F.col("table_name").isin(list(keys_by_table))).select(
        *COORDS,
        "pos",
        F.col("table_name").alias("route"),
        F.when(F.col("op") == DELETE, "delete").otherwise("upsert").alias("action"),
        F.when(key.rlike("^-?[0-9]+$"), key.try_cast("bigint")).alias("row_key"),
    )


def as_text(c: Column, dtype: str) -> Column:
    """A typed value as change-image text: booleans as 1 or 0, decimals at their scale,
    times with a fraction of a second only if they have one."""
    if dtype == "boolean":
        return F.when(c, "1").when(~c, "0")
    return c.cast("string")


def backfill_changes(df: DataFrame, db: str, table: str, columns: list[str], where: Column | str | None = None) -> DataFrame:
    """A filtered, projected scan replayed as INSERT events with time 0."""
    if where is not None:
        df = df.where(where)
    types = dict(df.dtypes)
    pairs = []
    for c in columns:
        pairs += [F.lit(c), as_text(F.col(c), types[c])]
    return df.select(
        F.lit(db).alias("db"),
        F.lit(table).alias("table_name"),
        F.lit(INSERT).alias("op"),
        F.lit(0).cast("bigint").alias("ts_ms"),
        empty_map().alias("before"),
        F.create_map(*pairs).alias("after"),
    )
