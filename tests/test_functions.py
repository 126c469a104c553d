"""Unit tests for column expressions."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string

from inboxframe.functions import display, phones, times
from inboxframe.functions.sends import gateway_payload
from inboxframe.functions.strict_json import as_count, extract_raw_member, with_json
from inboxframe.operators.sends import decode_receipts
from tests.support import at, collect_column, make_dataframe


def values(spark, items):
    return spark.createDataFrame(pa.table({"value": list(items)}))


def assert_maps(spark, column_fn, expected):
    result_df = values(spark, expected).select("value", column_fn(col("value")))
    assert dict(result_df.collect()) == expected


def test_short_code_key(spark):
    unchanged = {phone: phone for phone in ("+11234567", "+44123", "55501", None)}
    stripped = {"+155501": "55501", "+1123456": "123456", "+1ab": "ab", "+1": ""}
    assert_maps(spark, phones.short_code_key, unchanged | stripped)


def test_canonical_number(spark):
    format_variants = (
        "(202) 555-0101",
        "1 202 555 0101",
        "+1 202-555-0101",
        "+12025550101 ",
    )
    invalid_numbers = ("22025550101", "2025550101\n", "٢٠٢٥٥٥٠١٠١", "Bank", None)
    unchanged = {phone: phone for phone in invalid_numbers}
    edge_cases = {"1025550101": "+11025550101", "+1 555-01": "55501", "()": ""}
    expected = dict.fromkeys(format_variants, "+12025550101") | unchanged | edge_cases
    assert_maps(spark, phones.canonical_number, expected)


def test_preview_counts_code_points(spark):
    expected = {"x" * 50: "x" * 50, "x" * 51: "x" * 50 + "...", "😀" * 30: "😀" * 30}
    assert_maps(spark, display.preview, expected)


def test_only_null_and_empty_bodies_get_a_placeholder(spark):
    assert_maps(
        spark,
        display.display_body,
        {None: "(no content)", "": "(no content)", " ": " "},
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamp = times.timestamp_literal(datetime(2024, 3, 10, 2, 30, 59, 500000))
    result_df = spark.range(1).select(
        display.format_long_time(timestamp),
        display.format_short_time(timestamp),
        times.hour_start(timestamp),
        times.seconds_between(
            times.timestamp_literal(datetime(2024, 3, 10)), timestamp
        ),
        times.timestamp_literal(
            datetime(2024, 3, 10, 4, tzinfo=timezone(timedelta(hours=2)))
        ),
    )
    expected_hour = datetime(2024, 3, 10, 2)
    assert result_df.first() == (
        "2024-03-10 02:30",
        "03-10 02:30",
        expected_hour,
        9059.5,
        expected_hour,
    )


def test_json_is_parsed_strictly(spark):
    # Synthetic inputs, each deliberately malformed in a way that a lenient parser accepts.
    malformed = [
        None,
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "{}]",
        "1,2",
        '{},"x"',
        "{'a':1}",
        '{"a":NaN}',
    ]
    malformed += [
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        '{"a":"\\q"}',
        "\ufeff{}",
        "/**/{}",
        "nul",
    ]
    valid = {" {}\n": "object", '{"a":1,"a":2}': "object", "\tnull": "null"}
    valid |= {"[]": "other", "0": "other", '[{"a":1,"a":2}]': "other"}
    expected = dict.fromkeys(malformed, "invalid") | valid
    parsed_df = with_json(values(spark, expected), col("value"), ["a"])
    assert dict(parsed_df.select("value", "json_kind").collect()) == expected


def test_as_count_accepts_only_non_negative_integers_in_long_range(spark):
    accepted = {
        "0": 0,
        "-0.0": 0,
        "10.0": 10,
        "1e2": 100,
        "25e-0": 25,
        str(2**63 - 1): 2**63 - 1,
    }
    rejected = [
        "-1",
        "2.5",
        "1e-1",
        "10.000000000000000000001",
        str(2**63),
        "1e19",
        "1e400",
    ]
    accepted |= {
        "9007199254740993e0": 2**53 + 1,
        "0.0120E+4": 120,
        "1500e-2": 15,
        "-0e-400": 0,
    }
    rejected += ["1e-400", "1.0000000000000000001e0", "-1e2", "9223372036854775808e0"]
    expected = accepted | dict.fromkeys([*rejected, '"20"', "true", "null", "[1]"])
    json_col = format_string('{"n":%s}', "value")
    parsed_df = with_json(values(spark, expected), json_col, ["n"])
    count_col = as_count(col("json.n"), extract_raw_member(json_col, "n"))
    assert dict(parsed_df.select("value", count_col).collect()) == expected


def test_decode_receipts_extracts_message_ids(spark):
    expected = {
        '{"id":"g\\u0031"}': "g1",
        '{"id":""}': "",
        '{"id":"null"}': "null",
        '{"id":"a","id":"b"}': "b",
        '{"id":12345678901234567890}': "12345678901234567890",
        '{"id":1e400}': "1e400",
        '{"id":12345678901234567890.5}': "12345678901234567890.5",
        '{"id":"a","id":7}': "7",
        '{"a\\"1":"2\\\\", "id": [-0.10, "3 -4"]}': '[-0.10,"3 -4"]',
        '{"id":false}': "false",
        '{"id": {"b": 1, "a": [2, "x"]}}': '{"b":1,"a":[2,"x"]}',
    }
    without_id = [
        "{}",
        '{"id":null}',
        '{"ID":"a"}',
        '[{"id":"a"}]',
        '[{"id":1,"id":2}]',
        '"ok"',
    ]
    expected |= dict.fromkeys(without_id, "unknown")
    expected |= dict.fromkeys(["not json", "null", None])
    receipts = [
        (request_id, 202, "", body, at("09:00"))
        for request_id, body in enumerate(expected)
    ]
    decoded_df = decode_receipts(make_dataframe(spark, "receipts", receipts))
    assert collect_column(decoded_df, "message_id", order_by="request_id") == list(
        expected.values()
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(), min_size=40, max_size=40))
def test_gateway_payload_matches_standard_json_encoding(spark, texts):
    texts += [
        "".join(map(chr, range(160))),
        "\\u001F",
        "\\\x1f",
        "\\\\u001A\x1a",
        "\u2028😀/",
    ]
    json_options = {"ensure_ascii": False, "separators": (",", ":")}
    expected = {
        text: json.dumps({"message": text, "phoneNumbers": [text]}, **json_options)
        for text in texts
    }
    assert_maps(spark, lambda text_col: gateway_payload(text_col, text_col), expected)
