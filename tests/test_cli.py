from pathlib import Path

import pytest

from tests.helpers import (
    assert_rows_equal,
    make_bronze_df,
    make_log_line,
    make_record,
    write_logs,
)
from viewmart.cli import JOBS, QUERIES, main, open_rows


def build_gold_command(
    base_dir, window="20220401-20220430", mapping="CHANNEL,VOD=Live,Paid"
):
    path_options = [
        f"--{name}={base_dir}/{name}" for name in ("log-folder", "gold", "quarantine")
    ]
    return [
        "logs_to_gold",
        *path_options,
        f"--window={window}",
        "--report-date=20220501",
        f"--mapping={mapping}",
    ]


def test_job_accepts_parameters_as_cli_options(spark, tmp_path, capsys):
    write_logs(
        tmp_path / "log-folder",
        {"20220401.json": [make_log_line("C01"), make_log_line("C01", "VOD", 90)]},
    )
    main(build_gold_command(tmp_path))
    gold_df = open_rows(spark, str(tmp_path / "gold"))
    assert_rows_equal(
        gold_df.select("contract", "live_duration", "paid_duration", "most_watch"),
        [("C01", 60, 90, "Paid")],
    )
    assert "C01" in capsys.readouterr().out


@pytest.mark.parametrize(
    "wrong",
    [{"window": "20220430-20220401"}, {"window": "April"}, {"mapping": "A,B=TV"}],
)
def test_rejects_malformed_options_before_running_job(tmp_path, wrong):
    with pytest.raises(SystemExit):
        main(build_gold_command(tmp_path, **wrong))
    assert not list(tmp_path.iterdir())


def test_named_query_accepts_custom_month_and_writes_output(
    spark, awkward_dir, tmp_path
):
    output = str(tmp_path / "out")
    main(
        [
            f"--output={output}",
            "expected_day_files",
            f"--data-dir={awkward_dir}",
            "--month=20220201-20220228",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output).groupBy("delivery").count(), [("missing", 28)]
    )


def test_stream_reads_parquet_folder(spark, tmp_path):
    make_bronze_df(spark, [make_record("C01", 1), make_record("C01", 2)]).write.parquet(
        str(tmp_path / "records")
    )
    main(
        [
            "track_spells",
            *[f"--{name}={tmp_path}/{name}" for name in ("records", "spells", "run")],
        ]
    )
    assert_rows_equal(
        open_rows(spark, str(tmp_path / "spells")).select("contract", "row_count"),
        [("C01", 2)],
    )


def test_stream_reads_log_folder(spark, tmp_path):
    logs = write_logs(
        tmp_path / "logs",
        {
            "20220401.json": [make_log_line("C01")],
            "undated.json": [make_log_line("C02")],
        },
    )
    main(
        [
            "keep_distinct_records",
            f"--records=logs:{logs}",
            f"--distinct={tmp_path}/out",
            f"--run={tmp_path}/run",
        ]
    )
    assert_rows_equal(open_rows(spark, str(tmp_path / "out")), [make_record("C01")])


def test_open_rows_supports_format_prefix(spark, tmp_path):
    spark.range(2).write.orc(str(tmp_path / "rows"))
    assert_rows_equal(open_rows(spark, f"orc::{tmp_path}/rows"), [(0,), (1,)])


def test_every_command_is_documented():
    root = Path(__file__).parents[1]
    for commands, doc_path in ((JOBS, "README.md"), (QUERIES, "docs/queries.md")):
        text = (root / doc_path).read_text(encoding="utf-8")
        assert [
            command.__name__
            for command in commands
            if f"`{command.__name__}`" not in text
        ] == []
