"""Tests against hand-computed results, covering nulls, ties and boundary values."""

from datetime import date, datetime

from tests.awkward_data import write_data_folder
from tests.helpers import april, assert_rows_equal, make_bronze_df, make_df, make_record
from viewmart.functions.categories import with_most_watched
from viewmart.models.projection import project_segments
from viewmart.operators.history import classify_changes
from viewmart.plans import rfm
from viewmart.plans.bronze import deduplicate
from viewmart.plans.orders import compute_order_totals
from viewmart.plans.queries import contracts_at_month_start
from viewmart.plans.silver import pivot_group_durations
from viewmart.plans.subscribers import CONTRACT_DIMENSION
from viewmart.quality.deliveries import field_drift
from viewmart.quality.queries import firmware_fault_rates, resend_impact_by_day
from viewmart.quality.registers import count_history_violations
from viewmart.reports.households import assign_households
from viewmart.reports.queries import plan_change_flows
from viewmart.reports.subscribers import build_customer_overview
from viewmart.sources.extracts import DEFAULT_MONTH, SCHEMAS

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2022, month, 1) for month in (1, 2, 3, 4))


def make_contract_version(contract, plan, start, end=None, is_current=None) -> tuple:
    return (
        contract,
        plan,
        "North",
        "active",
        end is None if is_current is None else is_current,
        start,
        end,
    )


def profile(contract, start, rfm_code=111, tv=0) -> tuple:
    return (contract, tv, None, 0, 0, 0, rfm_code, "TV", False, start, None)


def test_contracts_at_month_start(spark, tmp_path):
    effective_versions = [
        make_contract_version("starts", "b", APRIL),
        make_contract_version("tied", "a", JANUARY),
    ]
    excluded_versions = [
        make_contract_version("ended", "a", JANUARY, APRIL),
        make_contract_version("tied", None, JANUARY),
    ]
    excluded_versions.append(
        make_contract_version("late", "a", APRIL.replace(microsecond=1))
    )
    data_dir = write_data_folder(
        tmp_path, {"contract_dim": effective_versions + excluded_versions}
    )
    assert_rows_equal(
        contracts_at_month_start(spark, str(data_dir)), effective_versions
    )


def test_resend_impact_by_day(spark, tmp_path):
    existing = [
        *[make_record("C01", 1, log_id="twice")] * 2,
        make_record("C01", 3, log_id="same"),
        make_record("C01", 3),
    ]
    resend_values = [
        ("20220409", "twice", 1),
        ("20220402", "twice", 10),
        ("20220403", "same", 60),
        ("x", "new", None),
    ]
    resends = [
        (
            resend_id,
            path,
            APRIL,
            "viewing",
            "log",
            log_id,
            0,
            {"TotalDuration": seconds},
        )
        for resend_id, (path, log_id, seconds) in enumerate(
            [*resend_values, ("20220403", None, 5)]
        )
    ]
    data_dir = write_data_folder(
        tmp_path, {"watch_log": existing, "log_resends": resends}
    )
    assert_rows_equal(
        resend_impact_by_day(spark, str(data_dir)),
        [(april(1), -2, -120), (april(2), 2, 20), (None, 1, 0)],
    )


def test_plan_change_flows(spark, tmp_path):
    versions = [
        ("C01", "a", JANUARY),
        ("C01", None, FEBRUARY),
        ("C01", "b", MARCH),
        ("C01", "b", APRIL),
    ]
    versions += [
        ("C02", "a", JANUARY),
        ("C02", "a", datetime(2022, 3, 31, 23)),
        ("C02", "b", datetime(2022, 3, 31, 23)),
    ]
    data_dir = write_data_folder(
        tmp_path,
        {
            "contract_dim": [
                make_contract_version(*version)
                for version in [*versions, ("C02", "a", APRIL)]
            ]
        },
    )
    assert_rows_equal(
        plan_change_flows(spark, str(data_dir)),
        [(date(2022, 3, 1), "a", "b", 2), (april(1), "b", "a", 1)],
    )


def test_firmware_fault_rates(spark, tmp_path):
    devices = [
        (1, "aa:01", None, "M", "old"),
        (2, "AA01", None, "M", "new"),
        (3, "AA03", None, "M", "old"),
    ]
    changes = [
        (1, "d", 3, APRIL, None, None),
        (2, "c", 4, APRIL, None, {"mac": "AA04", "model": "M"}),
    ]
    mac_durations = [
        ("AA01", 86_400),
        ("aa01", 86_401),
        ("AA01", 0),
        ("AA01", None),
        ("AA03", -1),
        ("AA04", -1),
    ]
    records = [
        make_record("C01", mac=mac, seconds=seconds) for mac, seconds in mac_durations
    ]
    data_dir = write_data_folder(
        tmp_path, {"devices": devices, "device_changes": changes, "watch_log": records}
    )
    assert_rows_equal(
        firmware_fault_rates(spark, str(data_dir)),
        [("M", "new", 1, 4, 1, 0.25), ("M", None, 1, 1, 1, 1.0)],
    )


def test_order_totals(spark):
    payloads = [
        None,
        "{}",
        '{"1": 2.5, "2": null, "3": -1}',
        '{"1": 1, "1": 4}',
        '{"1": "5"}',
        '{"1": 2',
    ]
    totals = [
        (False, None, None),
        (True, 0, 0.0),
        (True, 2, 1.5),
        (True, 1, 4.0),
        *[(False, None, None)] * 2,
    ]
    result = compute_order_totals(
        make_df(spark, "batch_id long, payload string", enumerate(payloads))
    )
    assert_rows_equal(
        result, [(batch_id, *total) for batch_id, total in enumerate(totals)]
    )


def test_order_totals_validate_only_last_value_of_duplicate_key(spark):
    valid = [
        '{"a": {"x": 1, "x": 2}, "a": 7}',
        '{"a": "x", "\\u0061": 0.7e1}',
        '{"\\"": 9, "\\\\": null, "\\"": 7}',
    ]
    invalid = [
        f'{{"a": 7, "a": {value}}}'
        for value in ('"7"', '""', "true", "false", "[7]", '{"x": 1, "x": 2}')
    ]
    result = compute_order_totals(
        make_df(spark, "batch_id long, payload string", enumerate(valid + invalid))
    )
    totals = [(True, 1, 7.0)] * len(valid) + [(False, None, None)] * len(invalid)
    assert_rows_equal(
        result, [(batch_id, *total) for batch_id, total in enumerate(totals)]
    )


def test_classify_changes(spark):
    existing = [
        make_contract_version("same", None, JANUARY),
        make_contract_version("tied", "a", JANUARY),
        make_contract_version("left", "a", JANUARY),
    ]
    incoming = [
        ("same", None),
        ("tied", "a"),
        ("tied", "b"),
        ("back", "a"),
        (None, "a"),
    ]
    history = make_df(
        spark,
        SCHEMAS["contract_dim"],
        [*existing, make_contract_version("back", "a", JANUARY, MARCH)],
    )
    updates = make_df(
        spark,
        SCHEMAS["contract_updates"],
        [(*row, "North", "active", APRIL) for row in incoming],
    )
    expected = [
        ("same", "unchanged", None),
        ("tied", "changed", "plan_code"),
        ("left", "deleted", None),
    ]
    assert_rows_equal(
        classify_changes(history, updates, CONTRACT_DIMENSION),
        [*expected, ("back", "new", None)],
    )


def test_rfm_cut_points(spark):
    metrics = make_df(
        spark,
        "recency long, active_days long, monetary long",
        [(1, 3, -30), (1, 6, 0), (10, 30, 90)],
    )
    expected = [
        ("recency", 3, 1.0, 4.0),
        ("frequency", 3, 50 / 3, 140 / 3),
        ("monetary", 3, -10.0, 30.0),
    ]
    assert_rows_equal(rfm.compute_cut_points(metrics, 30), expected)


def test_rfm_code_grid(spark):
    grid = rfm.build_code_grid(
        make_df(spark, "rfm long, monetary long", [(131, 5), (131, 5), (132, -7)])
    )
    assert grid.count() == 27
    expected = [
        (131, "lost customers", 2, 10),
        (132, "potential loyalist", 1, -7),
        (313, "champions", 0, 0),
    ]
    assert_rows_equal(grid.filter("rfm IN (131, 132, 313)"), expected)


def test_deduplicate(spark):
    duplicates = [make_record("C01", log_id="copy")] * 2
    null_id_rows = [make_record("C01")] * 2
    conflicts = [
        make_record("C01", day, seconds=seconds, log_id="rival")
        for day, seconds in [(2, 5), (2, None), (None, 99)]
    ]
    expected = [
        (*duplicates[0], 2, False),
        (*conflicts[0], 3, True),
        *[(*row, 1, False) for row in null_id_rows],
    ]
    assert_rows_equal(
        deduplicate(make_bronze_df(spark, duplicates + null_id_rows + conflicts)),
        expected,
    )


def test_pivot_group_durations_with_most_watched(spark):
    catalog = make_df(
        spark,
        SCHEMAS["app_catalog"],
        [("A", "Live"), ("B", "Live"), ("C", "Shop"), ("D", None)],
    )
    views = [
        ("C1", "A", 1),
        ("C1", "B", 2),
        ("C1", "C", 3),
        ("C1", "a", 9),
        ("C2", "D", 9),
        ("C3", "A", 0),
    ]
    records = make_bronze_df(
        spark,
        [make_record(contract, None, app, seconds) for contract, app, seconds in views],
    )
    assert_rows_equal(
        with_most_watched(pivot_group_durations(records, catalog, ["Shop", "Live"])),
        [("C1", 3, 3, "shop", 3)],
    )


def test_most_watched_ignores_nulls(spark):
    pivot = make_df(
        spark,
        "tv_duration long, most_watch string, news_duration int",
        [(None, "x", -4), (None, "x", None)],
    )
    assert_rows_equal(
        with_most_watched(pivot), [(None, "news", -4, -4), (None, None, None, None)]
    )


def test_customer_overview(spark):
    versions = [
        make_contract_version("C01", "a", JANUARY, MARCH),
        make_contract_version("C01", "b", MARCH),
        make_contract_version("C01", None, MARCH),
    ]
    contracts = [
        *versions,
        make_contract_version("C02", None, APRIL),
        make_contract_version("C03", "a", JANUARY, MARCH),
    ]
    records = [
        make_record("C01", 30, seconds=70),
        make_record("C01", 30),
        make_record("C01", date(2022, 5, 1)),
        make_record("C02", None),
    ]
    overview = build_customer_overview(
        make_df(spark, SCHEMAS["contract_dim"], contracts),
        make_df(spark, "contract string", [("C01",), ("C01",), (None,)]),
        make_bronze_df(spark, records),
        make_df(
            spark,
            SCHEMAS["profile_history"],
            [profile("C01", MARCH, tv=999), profile("C01", APRIL, tv=100)],
        ),
        DEFAULT_MONTH,
    )
    expected_viewer = (
        "C01",
        "b",
        "North",
        "active",
        JANUARY,
        2,
        1,
        april(30),
        130,
        100,
        30,
    )
    assert_rows_equal(
        overview,
        [
            expected_viewer,
            ("C02", None, "North", "active", APRIL, 0, 0, None, 0, None, None),
        ],
    )


def test_count_history_violations(spark):
    rows = [
        make_contract_version("sound", "a", JANUARY, MARCH),
        make_contract_version("sound", None, MARCH),
        *[make_contract_version("twin", "a", MARCH)] * 2,
    ]
    rows += [
        make_contract_version("gap", "a", JANUARY, FEBRUARY),
        make_contract_version("gap", "a", MARCH, APRIL),
    ]
    rows.append(make_contract_version("back", "a", MARCH, JANUARY, is_current=True))
    expected = [
        ("twin", "many_current", 2),
        ("twin", "overlap", 1),
        ("gap", "gap", 1),
        ("gap", "no_current", 1),
    ]
    result = count_history_violations(
        make_df(spark, SCHEMAS["contract_dim"], rows), CONTRACT_DIMENSION
    )
    assert_rows_equal(
        result, [*expected, ("back", "reversed", 1), ("back", "flag_mismatch", 1)]
    )


def test_field_drift(spark):
    lines = [
        ("20220401", '{"_id": null, "_id": 1}'),
        ("20220409", '{"_id": 1, "_source": {"mac": 1}}'),
    ]
    lines += [("undated", '{"_ID": 1}'), ("20220420", '["_id"]')]
    expected = [
        ("_id", 2, april(1), april(9), True),
        ("_source", 1, april(9), april(9), True),
    ]
    expected += [
        ("_source.mac", 1, april(9), april(9), False),
        ("_ID", 1, None, None, False),
    ]
    assert_rows_equal(
        field_drift(make_df(spark, "file_path string, raw_line string", lines)),
        expected,
    )


def test_assign_households(spark):
    usage = [
        ("C3", "aa", 1),
        ("C2", "AA", 2),
        ("C2", "BB", -9),
        ("C4", "BB", None),
        ("0", "BB", 50),
        ("0", "CC", 50),
    ]
    usage += [
        ("C1", "CC", 4),
        ("C1", "000000000000", 1),
        ("C5", "000000000000", 8),
        ("C5", None, 8),
    ]
    result = assign_households(
        make_bronze_df(
            spark,
            [make_record(contract, mac=mac, seconds=n) for contract, mac, n in usage],
        )
    )
    assert_rows_equal(
        result,
        [
            *[(contract, "C2", 3, 3) for contract in ("C2", "C3", "C4")],
            ("C1", "C1", 1, 5),
            ("C5", "C5", 1, 16),
        ],
    )


def test_project_segments(spark):
    # Of two lost customers, one stays lost and one becomes a champion. Champions have no observed outgoing transitions.
    rows = [
        profile("C01", MARCH, 131),
        profile("C01", APRIL, 111),
        profile("C02", MARCH),
        profile("C02", APRIL, 313),
    ]
    shares = project_segments(
        make_df(
            spark, SCHEMAS["profile_history"], [*rows, profile("C03", APRIL, None)]
        ),
        2,
    )
    expected_lost = [
        (step, "lost customers", share) for step, share in enumerate([0.5, 0.25, 0.125])
    ]
    assert_rows_equal(
        shares.filter("share > 0"),
        [
            *expected_lost,
            *[(step, "champions", 1 - share) for step, _, share in expected_lost],
        ],
    )
