"""Check that streaming jobs match batch results given incremental, out-of-order input and a mid-run failure."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    april,
    assert_rows_equal,
    make_log_line,
    make_record,
    run_sql,
    write_logs,
)
from viewmart.plans.bronze import volume_aggregates
from viewmart.sources.extracts import load, load_stream
from viewmart.sql_twins import get_equivalent_sql
from viewmart.streaming import devices, ingest, queries, viewing
from viewmart.streaming.runner import Run


class FailingRun(Run):
    """A run that fails between writing a micro-batch and committing the checkpoint, so the next run replays it."""

    def each_batch(self, stream, process_batch, mode="append"):
        def process_and_fail(batch_df, batch):
            process_batch(batch_df, batch)
            raise RuntimeError("stopped for the test")

        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            super().each_batch(stream, process_and_fail, mode)


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Replay tables in two halves, yielding their streams with an initial run, a failing run, then its retry."""

    def generate_runs(*table_names):
        checkpoint = str(tmp_path / "progress")
        for split_index, run_classes in enumerate([[Run], [FailingRun, Run]]):
            for name in table_names:
                table = pq.read_table(awkward_dir / f"{name}.parquet")
                source_dir = tmp_path / f"{name}.parquet"
                source_dir.mkdir(exist_ok=True)
                pq.write_table(
                    table[split_index::2], source_dir / f"{split_index}.parquet"
                )
            for run_class in run_classes:
                yield *[
                    load_stream(spark, str(tmp_path), name) for name in table_names
                ], run_class(checkpoint)

    return generate_runs


@pytest.fixture
def batch_answer(awkward_dir):
    return lambda query: run_sql(get_equivalent_sql(query), awkward_dir)[1]


def test_log_files_are_ingested_exactly_once(tmp_path, new_table):
    bronze = new_table("bronze")
    quarantine = new_table("quarantine")
    checkpoint = str(tmp_path / "progress")
    # The malformed line is synthetic test data.
    log_dir = write_logs(
        tmp_path / "logs 20200101",
        {"20220409.json": [make_log_line("C01"), make_log_line("C01"), "{broken"]},
    )
    ingest.ingest_log_files(log_dir, bronze, quarantine, Run(checkpoint))
    write_logs(
        Path(log_dir),
        {"day=20220401/a b.json": [make_log_line("C02")], "undated.json": ["{}"]},
    )
    for run in (FailingRun(checkpoint), Run(checkpoint), Run(checkpoint)):
        ingest.ingest_log_files(log_dir, bronze, quarantine, run)
    assert_rows_equal(
        bronze.read(),
        [make_record("C01", 9), make_record("C01", 9), make_record("C02", 1)],
    )
    assert_rows_equal(
        quarantine.read(),
        [
            ("20220409.json", "{broken", "not_json_object"),
            ("undated.json", "{}", "no_date"),
        ],
    )


@pytest.mark.parametrize(
    ("job", "source", "query"),
    [
        (ingest.monitor_resends, "log_resends", queries.stream_resend_lateness),
        (
            viewing.track_category_usage,
            "watch_log",
            queries.stream_sliding_category_usage,
        ),
    ],
)
def test_running_totals(replay, new_table, batch_answer, job, source, query):
    table = new_table("totals")
    for stream, run in replay(source):
        job(stream, table, run)
    assert_rows_equal(table.read(), batch_answer(query))


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (viewing.track_profiles, queries.stream_contract_profiles),
        (viewing.track_spells, queries.stream_viewing_spells),
    ],
)
def test_contract_totals_with_compaction_between_runs(
    replay, new_keyed_table, batch_answer, job, query
):
    table = new_keyed_table("totals")
    for stream, run in replay("watch_log"):
        table.fold()
        job(stream, table, run)
    assert_rows_equal(table.read(), batch_answer(query))


def test_deduplicates_records(replay, new_table, batch_answer):
    table = new_table("distinct")
    for records, run in replay("watch_log"):
        ingest.keep_distinct_records(records, table, run)
    assert_rows_equal(
        table.read().groupBy("log_date").agg(*volume_aggregates()),
        batch_answer(queries.stream_dedup_records),
    )


@pytest.mark.usefixtures("at_scale")
def test_blocked_viewing_alerts(spark, awkward_dir, replay, new_table, batch_answer):
    table = new_table("alerts")
    contracts = load(spark, str(awkward_dir), "contract_dim")
    for records, run in replay("watch_log"):
        viewing.alert_blocked_viewing(records, contracts, table, run)
    assert_rows_equal(table.read(), batch_answer(queries.stream_blocked_viewing_alerts))


def test_device_mirror(spark, awkward_dir, replay, new_keyed_table, batch_answer):
    table = new_keyed_table("mirror")
    snapshot = load(spark, str(awkward_dir), "devices")
    for changes, run in replay("device_changes"):
        devices.mirror_register(changes, snapshot, table, run)
    assert_rows_equal(
        devices.get_current_devices(table), batch_answer(queries.stream_device_mirror)
    )


@pytest.mark.usefixtures("at_scale")
def test_device_history(
    spark, awkward_dir, replay, new_table, new_keyed_table, batch_answer
):
    table = new_keyed_table("history")
    snapshot = load(spark, str(awkward_dir), "devices")
    for changes, run in replay("device_changes"):
        devices.track_device_history(
            changes, snapshot, april(1), table, new_table("journal"), run
        )
    assert_rows_equal(table.read(), batch_answer(queries.stream_device_history))


def test_fleet_counts_recover_from_failure_between_table_writes(
    spark, awkward_dir, replay, new_keyed_table, batch_answer
):
    counts, contract_counts, mirror = map(
        new_keyed_table, ("counts", "holders", "mirror")
    )
    for changes, run in replay("device_changes"):
        error = (
            RuntimeError("stopped for the test")
            if isinstance(run, FailingRun)
            else None
        )
        with patch.object(mirror, "upsert", wraps=mirror.upsert, side_effect=error):
            devices.track_fleet(
                changes,
                load(spark, str(awkward_dir), "devices"),
                counts,
                contract_counts,
                mirror,
                run,
            )
    assert_rows_equal(counts.read(), batch_answer(queries.stream_fleet_counts))


def test_device_activations(replay, new_table, new_keyed_table, batch_answer):
    table = new_keyed_table("activations")
    for changes, records, run in replay("device_changes", "watch_log"):
        devices.track_activations(changes, records, table, new_table("events"), run)
    assert_rows_equal(table.read(), batch_answer(queries.stream_box_activation))
