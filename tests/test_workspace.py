from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.helpers import assert_rows_equal
from viewmart.session import run_concurrently
from viewmart.workspace import materialize, get_shared_folder, short_lived_work


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        checkpoint_dir in file.parents
        for file in get_input_files(materialize(spark.range(3)))
    )


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_cleanup_removes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(2))
    with short_lived_work(spark):
        temp_files = get_input_files(materialize(outer_df))
        assert temp_files and all(map(Path.exists, temp_files))
    assert not any(map(Path.exists, temp_files))
    assert_rows_equal(materialize(outer_df), [(0,), (1,)])


def test_run_concurrently_continues_after_job_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda divisor: results.append(6 // divisor), range(4), at_once=1
        )
    assert results == [6, 3, 2]
