"""Test parsing of log lines with duplicate JSON keys. All lines are synthetic, and some are deliberately malformed."""

import json

from tests.helpers import assert_rows_equal, make_df
from viewmart.plans.bronze import parse_flat_records, parse_nested_records, parse_lines

SPECIAL_CHARS_ID = '[s"é\\\n%s]'
ACCEPTED_LINES = {
    '{"_score":"x","_score":1}': (None, 1, None, None),
    '{"_score":[1],"_id":"some","_score":null}': ("some", None, None, None),
    '{"_score":1,"_score":2}': (None, 2, None, None),
    '{"_source":{"TotalDuration":"60s","Contract":"","TotalDuration":60}}': (
        None,
        None,
        "",
        60,
    ),
    '{"_source":5,"_source":{"TotalDuration":1.5,"TotalDuration":-7,"Contract":12}}': (
        None,
        None,
        "12",
        -7,
    ),
    '{"_source":{"Contract":"C1","TotalDuration":true},"_source":{}}': (
        None,
        None,
        None,
        None,
    ),
    f'{{"_score":{{}},"_id":{json.dumps(SPECIAL_CHARS_ID)},"_score":{2**63 - 1}}}': (
        SPECIAL_CHARS_ID,
        2**63 - 1,
        None,
        None,
    ),
}
REJECTED_LINES = {
    '{"_score":1,"_score":"x"}': "wrong_type",
    '{"_score":"x","_score":"1"}': "wrong_type",
    '{"_score":"x","_score":1.0}': "wrong_type",
    '{"_score":"x","_score":1e2}': "wrong_type",
    f'{{"_score":"x","_score":{2**63}}}': "wrong_type",
    '{"_source":{},"_source":"{}"}': "wrong_type",
    '{"_source":{},"_source":[{}]}': "wrong_type",
    '{"_score":"x","_score":1} and more': "not_json_object",
    '{"_score":"x","_score":1,"_id":"cut': "not_json_object",
    's{"_score":1}': "not_json_object",
    "null": "not_json_object",
}


def test_duplicate_json_keys_use_last_value(spark):
    lines_df = make_df(
        spark,
        "file_path string, raw_line string",
        [("20220401.json", line) for line in ACCEPTED_LINES | REJECTED_LINES],
    )
    parsed_df = parse_lines(lines_df)
    columns = ["log_id", "score", "contract", "total_duration"]
    assert_rows_equal(
        parsed_df.filter("reason IS NOT NULL").select("raw_line", "reason"),
        REJECTED_LINES.items(),
    )
    assert_rows_equal(
        parsed_df.filter("reason IS NULL").select(*columns), ACCEPTED_LINES.values()
    )
    assert_rows_equal(
        parse_flat_records(lines_df).select(*columns), ACCEPTED_LINES.values()
    )
    nested_df = parse_nested_records(lines_df).select(
        "_id", "_score", "_source.Contract", "_source.TotalDuration"
    )
    assert_rows_equal(nested_df, ACCEPTED_LINES.values())
