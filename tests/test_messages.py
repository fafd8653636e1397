"""Tests for batch jobs on the trade log. The malformed payloads are synthetic."""

import json
from datetime import date

from pyspark.sql import functions as F

from tests import builders
from tests.builders import make_message, collect_rows
from ticklane.functions.epoch import DAY_MS
from ticklane.plans.messages.inspection import describe_messages, profile_keys
from ticklane.plans.messages.lag import build_lag_report
from ticklane.plans.messages.rollup import apply_load, refresh_rollup, rollup_table
from ticklane.plans.messages.validation import quarantine_messages, get_validated_tables


def test_quarantine_routes_each_message_to_one_table_idempotently(spark, tmp_path):
    invalid_payloads = {
        b"\xc3(": "unreadable",
        make_message(i="", s=None).encode(): "bad_id",
        make_message(s=None, T="1").encode(): "bad_symbol",
        make_message(T="1", p="0").encode(): "bad_time",
        make_message(p="Infinity").encode(): "bad_price",
        make_message(v=-1).encode(): "bad_quantity",
        make_message(S=None).encode(): "bad_side",
    }
    log = builders.log(spark, [*invalid_payloads, make_message(p=2.5, s=" ", BT="odd")])
    quarantine_messages(log, str(tmp_path))
    quarantine_messages(log, str(tmp_path))

    tables = get_validated_tables(spark, str(tmp_path))
    assert collect_rows(tables.accepted(), "message_id", "price", "symbol") == [
        (8, 2.5, " ")
    ]
    expected = [
        (offset, payload, reason)
        for offset, (payload, reason) in enumerate(invalid_payloads.items(), start=1)
    ]
    assert (
        collect_rows(tables.quarantined(), "log_offset", "payload", "reason")
        == expected
    )


def test_describe_messages_handles_all_json_types(spark):
    valid_cases = {
        ' {"s":1,"é":{"x":2},"S":3,"s":4} ': ("object", "S,s,é"),
        "{}": ("object", ""),
        '[{"a":1}]': ("array", None),
        '"{}"': ("string", None),
        '""': ("string", None),
        "-1.5e3": ("number", None),
        "false": ("boolean", None),
        "null\n": ("null", None),
    }
    malformed = [None, "", " ", "nul", "1 2", "1,2", '{"a":1', b'"\xff"']
    actual = collect_rows(
        describe_messages(builders.log(spark, [*valid_cases, *malformed]))
    )

    assert [row[1:3] for row in actual] == [
        *valid_cases.values(),
        *[("unreadable", None)] * len(malformed),
    ]
    assert [json.loads(row[3]) for row in actual[: len(valid_cases)]] == [
        json.loads(text) for text in valid_cases
    ]
    assert {row[3] for row in actual[len(valid_cases) :]} == {None}


def test_profile_keys_uses_last_value_of_duplicate_key(spark):
    log = builders.log(
        spark,
        [
            '{"s":1,"S":null,"s":"1"}',
            '{"s":"x","meta":{"s":2},"tags":[],"BT":true,"p":1e400}',
            "[]",
        ],
    )
    assert collect_rows(
        profile_keys(log), "key_name", "json_kind", "message_count", "is_known"
    ) == [
        ("BT", "boolean", 1, True),
        ("S", "null", 1, True),
        ("meta", "object", 1, False),
        ("p", "number", 1, True),
        ("s", "string", 2, True),
        ("tags", "array", 1, False),
    ]


def test_out_of_order_check_compares_only_lower_offsets(spark):
    log = builders.log(
        spark, [make_message(T=time) for time in (50, 40, 45, 50, 200)], [100] * 5
    )
    duplicate_offset_df = log.withColumn(
        "log_offset", F.greatest("log_offset", F.lit(2))
    )
    assert collect_rows(build_lag_report(duplicate_offset_df)) == [
        (0, 5, 1, 50, 60, 60)
    ]


def test_rollup_loads_are_order_independent_and_idempotent(spark, tmp_path):
    trades = [
        make_message(p="2", v="3"),
        make_message(p="4"),
        make_message(p="1"),
        make_message(p="0"),
    ]
    log = builders.log(spark, trades, [0, DAY_MS - 1, DAY_MS, 2 * DAY_MS])
    path = str(tmp_path)

    assert apply_load(log, date(1970, 1, 2), path) and not apply_load(
        log, date(1970, 1, 2), path
    )
    assert refresh_rollup(log, path, before=date(1970, 1, 3)) == [date(1970, 1, 1)]
    assert refresh_rollup(log, path) == [date(1970, 1, 3)]
    assert refresh_rollup(log, path) == []
    assert collect_rows(rollup_table(spark, path).read()) == [
        ("A", 0, 3, 5.0, 11.0, 1.0, 4.0, 2)
    ]


def test_refresh_reloads_days_with_new_messages(spark, tmp_path):
    log = builders.log(
        spark, [make_message()] * 5, [0, DAY_MS, DAY_MS + 1, DAY_MS + 2, 5]
    )
    path = str(tmp_path)
    refreshed = [
        refresh_rollup(log.filter(f"message_id <= {max_id}"), path)
        for max_id in (2, 4, 5)
    ]
    assert [[day.day for day in days] for days in refreshed] == [[1, 2], [2], [1]]
    assert collect_rows(
        rollup_table(spark, path).read(), "trade_count", "load_count"
    ) == [(5, 2)]
