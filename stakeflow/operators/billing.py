"""Monthly statements of API use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.times import add_hours
from stakeflow.streaming.state import VersionStore

STATEMENT_KEYS = ["org_name", "interface_id", "billing_rules", "bill_month", "call_month"]
CHARGED = "1"


def statement_lines(calls: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Calls, charged calls and their cost per customer, interface, rule and month.

    ``calls`` are normalised API calls with the UTC time ``arrived`` of their log
    record.  A call is billed in the month it arrived, on a line for the month it
    was made.  Costs are cut to 6 places; one that is missing or no plain decimal
    number adds nothing.
    """
    cost = F.regexp_extract("cost", r"^([+-]?\d+(?:\.\d{1,6})?)\d*$", 1).try_cast("decimal(38,6)")
    charged = F.coalesce(F.col("charge_status") == CHARGED, F.lit(False))
    return (
        calls.withColumns({
            "bill_month": F.date_format(add_hours(F.col("arrived"), offset_hours), "yyyy-MM"),
            "call_month": F.substring("request_time", 1, 7),
        })
        .groupBy(*STATEMENT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(charged).alias("charged_calls"),
            F.coalesce(F.sum(F.when(charged, cost)), F.lit(0)).cast("decimal(38,6)").alias("amount"),
        )
    )


def issue_statements(lines: DataFrame, store: VersionStore, month: str) -> DataFrame:
    """Write the statements of all months up to ``month`` (``yyyy-MM``, still open) and return them.

    Every month before ``month`` is written once, to a folder of its own, and is
    never written again, whatever ``lines`` say of it later.  The open month is
    written anew by every run.
    """
    closed = set(store.versions("closed"))
    number = lambda m: int(m.replace("-", ""))
    months = [r[0] for r in lines.where(F.col("bill_month") < month).select("bill_month").distinct().collect()]
    for m in sorted(months):
        if number(m) not in closed:
            store.write("closed", number(m), lines.where(F.col("bill_month") == m))
    run = max(store.versions("open"), default=0) + 1
    parts = [store.write("open", run, lines.where(F.col("bill_month") == month))]
    past = [store.path("closed", v) for v in store.versions("closed") if v < number(month)]
    if past:
        parts.append(lines.sparkSession.read.schema(lines.schema).parquet(*past))
    return reduce(DataFrame.unionByName, parts)
