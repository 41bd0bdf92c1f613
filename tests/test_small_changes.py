"""Check with Spark task metrics that the cost of changing 10 keys in 100,000 rows scales with the change size."""

import pytest

from tests.helpers import april, task_metrics
from viewmart.jobs.profiles import build_silver
from viewmart.jobs.resends import refresh_silver
from viewmart.operators.history import Dimension, upsert
from viewmart.operators.merge import merge_into
from viewmart.plans.bronze import DATE_PARTITION_COLUMN
from viewmart.sources.extracts import stream_parquet
from viewmart.streaming import devices, ingest, viewing
from viewmart.streaming.runner import Run

ROWS, CHANGED = 100_000, 10


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def records(spark, num_rows: int, seconds: int):
    envelope = [
        "string(id) AS log_id",
        "DATE '2022-04-01' AS log_date",
        "'' AS log_index",
        "'' AS log_type",
    ]
    source = [
        "'C' || id AS contract",
        "'B' || id AS mac",
        f"{seconds}L AS total_duration",
        "'VOD' AS app_name",
    ]
    return spark.range(num_rows).selectExpr(*envelope, "0L AS score", *source)


def make_device_registry(spark, num_rows: int, firmware: str):
    columns = [
        "id AS device_id",
        "'B' || id AS mac",
        "'C' || id AS contract",
        "'M' AS model",
    ]
    return spark.range(num_rows).selectExpr(*columns, f"'{firmware}' AS firmware")


def changes(spark, num_rows: int):
    changed_at = "TIMESTAMP_NTZ '2022-04-01' AS changed_at"
    new_row = "struct(mac, contract, model, firmware) AS new_row"
    return make_device_registry(spark, num_rows, "new").selectExpr(
        "device_id AS lsn", "'c' AS op", "device_id", changed_at, new_row
    )


@pytest.fixture
def deliver(spark, tmp_path):
    def append_and_stream(df, name: str = "input"):
        df.write.parquet(str(tmp_path / name), "append")
        return stream_parquet(spark, str(tmp_path / name))

    return append_and_stream


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "progress"))


def count_shuffled_records(tasks: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def assert_incremental_cost(tasks: list[dict], tables: int = 1) -> None:
    assert count_shuffled_records(tasks) < 50 * CHANGED * tables
    assert (
        0
        < sum(task["Output Metrics"]["Records Written"] for task in tasks)
        < 50 * CHANGED
    )


@pytest.mark.parametrize(
    "job", [viewing.track_profiles, viewing.track_spells, ingest.keep_distinct_records]
)
def test_watch_log_streams_are_incremental(spark, deliver, run, new_keyed_table, job):
    table = (
        new_keyed_table("out").base
        if job is ingest.keep_distinct_records
        else new_keyed_table("out")
    )
    job(deliver(records(spark, ROWS, 60)), table, run)
    stream = deliver(records(spark, CHANGED, 5))
    with task_metrics(spark) as tasks:
        job(stream, table, run)
    assert_incremental_cost(tasks)


@pytest.mark.parametrize("job", ["mirror", "history", "fleet"])
def test_cdc_streams_are_incremental(spark, deliver, run, new_keyed_table, job):
    snapshot, (table_a, table_b, table_c) = make_device_registry(
        spark, ROWS, "old"
    ), map(new_keyed_table, "abc")
    jobs = {
        "mirror": lambda stream: devices.mirror_register(
            stream, snapshot, table_a, run
        ),
        "history": lambda stream: devices.track_device_history(
            stream, snapshot, april(1), table_a, table_b.base, run
        ),
        "fleet": lambda stream: devices.track_fleet(
            stream, snapshot, table_a, table_b, table_c, run
        ),
    }
    jobs[job](deliver(changes(spark, 1)))
    stream = deliver(changes(spark, CHANGED))
    with task_metrics(spark) as tasks:
        jobs[job](stream)
    assert_incremental_cost(tasks, tables=3 if job == "fleet" else 1)


def test_activation_tracking_is_incremental(
    spark, deliver, run, new_keyed_table, new_table
):
    tables = (new_keyed_table("out"), new_table("events"))
    registrations = deliver(changes(spark, ROWS), "changes")
    devices.track_activations(
        registrations, deliver(records(spark, ROWS, 60)), *tables, run
    )
    stream = deliver(records(spark, CHANGED, 5))
    with task_metrics(spark) as tasks:
        devices.track_activations(registrations, stream, *tables, run)
    assert_incremental_cost(tasks)


def test_silver_refresh_is_incremental(spark, new_keyed_table):
    bronze = records(spark, ROWS, 60)
    silver = new_keyed_table("silver")
    build_silver(bronze, silver)
    source = "named_struct('Contract', contract, 'Mac', mac, 'TotalDuration', 5L, 'AppName', app_name) AS _source"
    envelope = [
        "1L AS resend_id",
        "'20220401' AS file_path",
        "'' AS _index",
        "'' AS _type",
        "log_id AS _id",
    ]
    resends = records(spark, CHANGED, 5).selectExpr(*envelope, "0L AS _score", source)
    with task_metrics(spark) as tasks:
        assert refresh_silver(bronze, silver, resends).count() == CHANGED
    assert_incremental_cost(tasks)


def test_merge_does_not_shuffle_unchanged_rows_and_rerun_is_noop(spark, new_table):
    bronze = new_table("bronze")
    bronze.save(records(spark, ROWS, 60), partition_by=DATE_PARTITION_COLUMN)
    with task_metrics(spark) as tasks:
        assert merge_into(bronze, records(spark, CHANGED, 5), "log_id") == (CHANGED, 0)
    assert count_shuffled_records(tasks) < 50 * CHANGED
    files = bronze.folder().files()
    assert merge_into(bronze, records(spark, CHANGED, 5), "log_id") == (0, 0)
    assert bronze.folder().files() == files


def test_merge_finds_matches_in_single_table_scan(spark, new_table):
    bronze = new_table("bronze")
    bronze.save(records(spark, ROWS, 60), partition_by=DATE_PARTITION_COLUMN)
    with task_metrics(spark) as tasks:
        assert merge_into(bronze, records(spark, CHANGED, 60), "log_id") == (0, 0)
    assert (
        ROWS
        <= sum(task["Input Metrics"]["Records Read"] for task in tasks)
        < ROWS + 50 * CHANGED
    )


def test_small_upsert_does_not_shuffle_history(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    effective_time = "TIMESTAMP_NTZ '2022-03-01' AS effective_time"
    end_time = "CAST(NULL AS timestamp_ntz) AS end_time"
    history = spark.range(ROWS).selectExpr(
        "id", "'basic' AS plan", "true AS is_current", effective_time, end_time
    )
    update_exprs = (
        "if(id % 2 = 0, 'basic', 'plus') AS plan",
        "TIMESTAMP_NTZ '2022-04-01' AS effective_time",
    )
    with task_metrics(spark) as tasks:
        result = upsert(
            history,
            spark.range(2 * CHANGED).selectExpr("id", *update_exprs),
            Dimension("id", ["plan"]),
        )
        counts = dict(result.groupBy("is_current").count().collect())
    assert counts == {True: ROWS, False: CHANGED}
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 10 * CHANGED
    )
