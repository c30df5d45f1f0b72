"""Change-stream jobs against their reference SQL at sf0.01."""

import os
import sys

import pytest

from stakeflow.plans import changes, changes_sql, records

sys.path.insert(0, os.path.dirname(__file__))
from sql_compare import assert_same, duck

CASES = [
    ("decode_canal_changes", changes.decode_canal_changes_job, changes_sql.DECODE_CANAL_CHANGES_SQL),
    ("changed_columns", changes.changed_columns_job, changes_sql.CHANGED_COLUMNS_SQL),
    ("drop_touch_updates", changes.drop_touch_updates_job, changes_sql.DROP_TOUCH_UPDATES_SQL),
    ("affected_companies", changes.affected_companies_job, changes_sql.AFFECTED_COMPANIES_SQL),
    ("change_audit", changes.change_audit_job, changes_sql.CHANGE_AUDIT_SQL),
    ("route_changes", changes.route_changes_job, changes_sql.ROUTE_CHANGES_SQL),
    ("mirror_table_changes", changes.mirror_table_changes_job, changes_sql.MIRROR_TABLE_CHANGES_SQL),
    ("propagate_keys", changes.propagate_keys_job, changes_sql.PROPAGATE_KEYS_SQL),
    ("backfill_changes", changes.backfill_changes_job, changes_sql.BACKFILL_CHANGES_SQL),
    ("decode_debezium_changes", changes.decode_debezium_changes_job, changes_sql.DECODE_DEBEZIUM_CHANGES_SQL),
    ("normalize_change_times", changes.normalize_change_times_job, changes_sql.NORMALIZE_CHANGE_TIMES_SQL),
    ("json_as_changes", changes.json_as_changes_job, changes_sql.JSON_AS_CHANGES_SQL),
    ("normalize_api_log", records.normalize_api_log_job, changes_sql.NORMALIZE_API_LOG_SQL),
    ("upsert_rows", changes.upsert_rows_job, changes_sql.UPSERT_ROWS_SQL),
    ("merge_columns", changes.merge_columns_job, changes_sql.MERGE_COLUMNS_SQL),
    ("replace_groups", changes.replace_groups_job, changes_sql.REPLACE_GROUPS_SQL),
    ("mapped_load", changes.mapped_load_job, changes_sql.MAPPED_LOAD_SQL),
    ("export_typed", changes.export_typed_job, changes_sql.EXPORT_TYPED_SQL),
    ("encode_canal_messages", changes.encode_canal_messages_job, changes_sql.ENCODE_CANAL_MESSAGES_SQL),
    ("impacted_companies", changes.impacted_companies_job, changes_sql.IMPACTED_COMPANIES_SQL),
    ("upsert_cells", changes.upsert_cells_job, changes_sql.UPSERT_CELLS_SQL),
    ("read_cells", changes.read_cells_job, changes_sql.READ_CELLS_SQL),
    ("register_history", changes.register_history_job, changes_sql.REGISTER_HISTORY_SQL),
    ("bill_api_calls", records.bill_api_calls_job, changes_sql.BILL_API_CALLS_SQL),
]


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(base):
    return duck(base)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, base, con, name, job, sql):
    assert_same(job(spark, base), con, sql)
