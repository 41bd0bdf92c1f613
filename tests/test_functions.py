import statistics
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.helpers import april, assert_rows_equal, make_df
from viewmart.functions.categories import AppMapping
from viewmart.functions.dates import (
    DateWindow,
    count_distinct_days,
    date_digits,
    day_file_name,
    file_date,
)
from viewmart.functions.json_text import is_json_object
from viewmart.functions.segments import (
    RFM_CODES,
    SEGMENTS,
    rfm_to_segment,
    invert_recency_score,
)
from viewmart.functions.values import array_literal, normalize_mac


def test_date_window_yields_one_file_per_day_across_month_boundary():
    window = DateWindow.parse("20220430", "20220501")
    assert [day_file_name(day) for day in window] == ["20220430.json", "20220501.json"]
    assert list(DateWindow.parse("2022-04-01", "2022-04-01", "%Y-%m-%d")) == [april(1)]


@pytest.mark.parametrize("start", ["2022-04-01", "2022041", "20220431", "20220406", ""])
def test_rejects_malformed_and_reversed_date_windows(start):
    with pytest.raises(ValueError):
        DateWindow.parse(start, "20220405")


def test_extracts_date_from_first_eight_consecutive_digits_in_path(spark):
    expected = [
        ("20220401.json", "20220401", april(1)),
        ("day=20220404/chunk-0.json", "20220404", april(4)),
        ("retry/20220402/20220404.json", "20220402", april(2)),
        ("dump 202204030930.json", "20220403", april(3)),
        ("20220431/20220401.json", "20220431", None),
        ("part-00000101/20220401.json", "00000101", None),
        ("2022040.json", None, None),
    ]
    paths_df = make_df(spark, "path string", [row[:1] for row in expected])
    assert_rows_equal(
        paths_df.select("path", date_digits("path"), file_date("path")), expected
    )


def test_counts_distinct_days_across_multiple_bitmap_words(spark):
    offsets_df = make_df(
        spark, "day int", [(0,), (0,), (63,), (64,), (127,), (128,), (199,)]
    )
    assert_rows_equal(offsets_df.agg(count_distinct_days(col("day"), 200)), [(6,)])


def test_is_json_object_accepts_only_single_complete_object(spark):
    valid_texts = [
        "{}",
        ' {"a": [1, {"b": null}]}\t',
        '{"a": 1, "a": 2}',
        '{"seal": 1, "error": "}"}',
    ]
    # Synthetic inputs that are deliberately malformed or not JSON objects.
    invalid_texts = [
        "",
        "null",
        "1",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{}],"seal":1}',
        "{'a': 1}",
        '{"a": NaN}',
        None,
    ]
    texts_df = make_df(
        spark, "text string", [(text,) for text in valid_texts + invalid_texts]
    )
    assert_rows_equal(
        texts_df.filter(is_json_object("text")), [(text,) for text in valid_texts]
    )


def test_segments_match_rfm_code_quartiles(spark):
    quartiles = statistics.quantiles(RFM_CODES, n=4, method="inclusive")
    codes_df = make_df(spark, "rfm bigint", [(code,) for code in (*RFM_CODES, None)])
    expected = [
        (code, SEGMENTS[sum(code > quartile for quartile in quartiles)])
        for code in RFM_CODES
    ]
    assert_rows_equal(
        codes_df.select("rfm", rfm_to_segment("rfm")), [*expected, (None, None)]
    )
    assert_rows_equal(
        codes_df.filter("rfm in (123, 213, 331)").select(invert_recency_score("rfm")),
        [(323,), (213,), (131,)],
    )


@pytest.mark.parametrize(
    ("apps", "categories"),
    [
        (["A", "B"], ["TV"]),
        ([], []),
        (["A", "A"], ["TV", "Film"]),
        (["A", "B"], ["TV", "tv"]),
        (["A"], ["a.b"]),
    ],
)
def test_rejects_invalid_app_mappings(apps, categories):
    with pytest.raises(ValueError):
        AppMapping(apps, categories)


def test_normalize_mac_changes_only_separators_and_ascii_case(spark):
    macs_df = make_df(spark, "mac string", [("02:ab-cd",), (" é-a",), (None,)])
    expected = [("02ABCD", "02:AB-CD"), (" éA", " é-A"), (None, None)]
    assert_rows_equal(
        macs_df.select(normalize_mac(), normalize_mac(keep_separators=True)), expected
    )


def test_array_literal_preserves_values(spark):
    texts = ["it's", '"\\', "😀", "", None]
    days = [date(1, 1, 1), april(2)]
    literals_df = spark.range(1).select(
        array_literal(texts, "string"), array_literal(days, "date")
    )
    assert_rows_equal(literals_df, [(texts, days)])
