"""Tests for skew handling and scan pruning: one hot key holds a third of each table, and no task may read it all."""

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.helpers import get_query_plan, task_metrics
from viewmart.jobs import queries as jobs
from viewmart.models import queries as models
from viewmart.operators import ordering, skew
from viewmart.operators.history import build_wide_change_set
from viewmart.plans import queries as plans
from viewmart.plans import rfm
from viewmart.plans.subscribers import CONTRACT_DIMENSION
from viewmart.quality import queries as quality
from viewmart.reports import queries as reports
from viewmart.sources.extracts import DEFAULT_MONTH, SCHEMAS, load
from viewmart.sources.folders import as_struct

NUM_ROWS = 30_000

_CONTRACT_EXPR = "if(id % 3 = 0, 'HOTEL', concat('C', id div 4))"
_MAC_EXPR = "if(id % 3 = 0, '02AA', concat('02BB', id div 4))"
_TIMESTAMP_EXPR = "TIMESTAMP_NTZ '2022-04-01' + make_dt_interval(0, 0, int(id))"
_DEVICE_EXPR = f"struct({_MAC_EXPR} AS mac, {_CONTRACT_EXPR} AS contract, 'M' AS model, string(id) AS firmware)"
# SQL expressions that derive the synthetic tables' columns from the row id. Unlisted columns are null.
COLUMN_EXPRS = {
    "log_id": "if(id % 3 = 0, 'again', string(id))",
    "log_date": "date_add(DATE '2022-04-01', if(id % 3 = 0, 0, int(id % 29)))",
    "contract": _CONTRACT_EXPR,
    "mac": _MAC_EXPR,
    "total_duration": "id + 1",
    "app_name": "if(id % 5 = 0, 'VOD', 'CHANNEL')",
    "plan_code": "string(id % 2)",
    "area": "'North'",
    "status": "'active'",
    "is_current": "true",
    "effective_time": _TIMESTAMP_EXPR,
    "rfm": "111 + id % 3",
    "lsn": "id",
    "op": "'u'",
    "device_id": "if(id % 3 = 0, 0, id)",
    "changed_at": _TIMESTAMP_EXPR,
    "new_row": _DEVICE_EXPR,
}


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("skewed")
    for name in (
        "watch_log",
        "contract_dim",
        "contract_updates",
        "profile_history",
        "devices",
        "device_changes",
    ):
        schema = as_struct(SCHEMAS[name])
        columns = [
            expr(COLUMN_EXPRS.get(field.name, "null"))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
        spark.range(NUM_ROWS, numPartitions=8).select(*columns).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Lower the skew thresholds and return a session with auto-broadcast joins and partition coalescing disabled."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2000)
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.mark.parametrize(
    "query",
    [
        jobs.job_bronze_to_gold,
        jobs.job_scd2_upsert,
        jobs.scd2_rebuild_timeline,
        plans.dedup_log_records,
        plans.cdc_latest_change,
        quality.unregistered_boxes,
        quality.scd2_integrity_audit,
        quality.duration_outliers,
        reports.daily_category_usage,
        reports.last_day_activity,
        reports.usage_by_plan_as_of,
        reports.customer_360,
        reports.household_groups,
        models.segment_mix_projection,
    ],
)
def test_no_task_receives_all_rows_of_hot_key(as_on_a_cluster, skewed_dir, query):
    with task_metrics(as_on_a_cluster) as tasks:
        query(as_on_a_cluster, skewed_dir).write.save(format="noop", mode="append")
    assert (
        0
        < max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < NUM_ROWS // 3
    )


def test_wide_change_set_for_hot_key_is_spread_across_partitions(spark):
    updates_df = spark.range(1000).selectExpr(
        *[f"'x' AS {name}" for name in CONTRACT_DIMENSION.update_columns[:-1]],
        _TIMESTAMP_EXPR,
    )
    updates_df = updates_df.toDF(*CONTRACT_DIMENSION.update_columns)
    history_df = updates_df.withColumns(
        {"is_current": lit(True), "end_time": col("effective_time")}
    )
    closed_df = build_wide_change_set(
        history_df, updates_df, CONTRACT_DIMENSION
    ).filter("change_kind = 'close'")
    partition_sizes = [
        size for _, size in closed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 * 1000 > 2 * max(partition_sizes)


def test_profiles_prune_columns_and_push_down_date_filter(spark, skewed_dir):
    plan = get_query_plan(
        rfm.compute_window_measures(
            load(spark, skewed_dir, "watch_log"), DEFAULT_MONTH, DEFAULT_MONTH.day_after
        )
    )
    assert (
        "ReadSchema: struct<log_date:date,contract:string,total_duration:bigint>"
        in plan
    )
    assert "GreaterThanOrEqual(log_date,2022-04-01)" in plan
    assert plan.count("hashpartitioning") == 1
