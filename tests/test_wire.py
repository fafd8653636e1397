"""Tests for decoding and encoding wire-format trades. The malformed payloads are synthetic."""

import json
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import builders
from tests.builders import get_physical_plan, collect_rows, collect_column
from ticklane.operators.usable import filter_valid_price_and_quantity
from ticklane.operators.wire import TRADE_COLUMNS, decode_trades, encode_trade
from ticklane.settings import session_settings

VALID_MESSAGES = {
    '{"i":"a","T":1704067200123,"p":"100.5","v":"0.25","S":"Buy","s":"AAAUSDT","BT":false,"RPI":true}': (
        ("a", 1704067200123, 100.5, 0.25, "AAAUSDT", "Buy", False, True)
    ),
    '{"i": "", "T": -5, "p": "12,5", "v": "2E2", "S": "Ｂuy", "s": " A ", "BT": true, "RPI": false}': (
        ("", -5, None, 200.0, " A ", "Ｂuy", True, False)
    ),
    r'{"i":"a\"b\\","T":1,"p":"1","v":"1","S":"Buy","s":"A\n","BT":false,"RPI":false}': (
        ('a"b\\', 1, 1.0, 1.0, "A\n", "Buy", False, False)
    ),
    '{"i":"b","T":999,"p":"abc","v":"1e-3","S":"buy","s":"A","x":1}': (
        "b",
        999,
        None,
        0.001,
        "A",
        "buy",
        None,
        None,
    ),
    '{"i":12,"T":"1000","p":7.5,"v":"","s":"B","BT":"true","RPI":1}': (
        "12",
        None,
        7.5,
        None,
        "B",
        None,
        None,
        None,
    ),
    '{"T":1.0,"P":"3","t":4,"meta":{"s":"inner"},"S":"Sell"}': (
        None,
        None,
        None,
        None,
        None,
        "Sell",
        None,
        None,
    ),
    '{"T":{"s":"inner"},"BT":[true],"s":"A"}': (
        None,
        None,
        None,
        None,
        "A",
        None,
        None,
        None,
    ),
    '{"i":"a","T":99999999999999999999,"p":"1","v":"1","S":"","s":"","BT":false,"RPI":false}': (
        ("a", None, 1.0, 1.0, "", "", False, False)
    ),
    '{"i":"first","i":"last","T":1,"T":"2","p":"1","p":null}': (
        "last",
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ),
    r'{"i":1.50,"s":1e3,"p":1e999,"S":"\"v\":1"}': (
        "1.50",
        None,
        math.inf,
        None,
        "1e3",
        '"v":1',
        None,
        None,
    ),
    '{"i":{"p":1},"s":[{"v":-2}],"p":3}': (
        '{"p":1}',
        None,
        3.0,
        None,
        '[{"v":-2}]',
        None,
        None,
        None,
    ),
    " {}\n": (None,) * 8,
}

MALFORMED_MESSAGES = [
    None,
    "",
    "not json",
    "null",
    "12",
    '"text"',
    '[{"i":"a"}]',
    '{"i":"a","T":1',
    '{"i":"a"} trailing',
    '{"i":"a"}{"i":"b"}',
    '{"i":"a"},{"i":"b"}',
    '{"i":"a"}]',
    '{"i":"a"}],"x":[1',
    '{"i":"a"}],"sealed":true} garbage',
    '{"i":"a"},"sealed":true} garbage',
    '{"i":"a",}',
    '{"i":01}',
    "{'i':'a'}",
    '{"i":"a","T":01,"p":"1","v":"1","S":"Buy","s":"A","BT":false,"RPI":false}',
    '{"i":"a\tb","T":1,"p":"1","v":"1","S":"Buy","s":"A","BT":false,"RPI":false}',
    b'{"i":"\xff","T":1,"p":"1","v":"1","S":"Buy","s":"A","BT":false,"RPI":false}',
]


@pytest.mark.parametrize(
    ("ansi", "case_sensitive"), [("true", "false"), ("false", "true")]
)
def test_invalid_field_does_not_affect_other_fields(spark, ansi, case_sensitive):
    with session_settings(
        spark,
        {"spark.sql.ansi.enabled": ansi, "spark.sql.caseSensitive": case_sensitive},
    ):
        decoded_rows = collect_rows(
            decode_trades(builders.log(spark, list(VALID_MESSAGES))),
            "message_id",
            "is_readable",
            *TRADE_COLUMNS,
        )
    assert [row[1:] for row in decoded_rows] == [
        (True, *fields) for fields in VALID_MESSAGES.values()
    ]


def test_malformed_messages_decode_to_null_fields(spark):
    decoded_rows = collect_rows(
        decode_trades(builders.log(spark, MALFORMED_MESSAGES)),
        "message_id",
        "is_readable",
        *TRADE_COLUMNS,
    )
    assert {
        payload: row[1:]
        for payload, row in zip(MALFORMED_MESSAGES, decoded_rows, strict=True)
    } == dict.fromkeys(MALFORMED_MESSAGES, (False, *[None] * 8))


def test_decoding_preserves_nan_and_infinity(spark):
    trade = decode_trades(
        builders.log(spark, [builders.make_message(p="NaN", v="Infinity")])
    ).first()
    assert math.isnan(trade.price) and trade.quantity == math.inf


def test_encoding_preserves_key_order_and_omits_nulls(spark):
    history_df = builders.make_history(
        spark,
        [{"is_block_trade": True, "quantity": None}, dict.fromkeys(TRADE_COLUMNS)],
    )
    populated_message, empty_message = collect_column(
        history_df.withColumn("message", encode_trade()), "message", by="record_id"
    )
    assert (
        populated_message
        == '{"i":"000001","T":0,"p":"1.0","S":"Buy","s":"A","BT":true}'
    )
    assert empty_message == "{}"


TRADE_STRATEGY = st.fixed_dictionaries(
    {
        "trade_id": st.none() | st.text(),
        "original_time": st.none() | st.integers(-(2**63), 2**63 - 1),
        "price": st.none() | st.floats(),
        "quantity": st.floats(),
        "symbol": st.text(),
        "side": st.text(),
        "is_block_trade": st.none() | st.booleans(),
        "reduce_position_indicator": st.booleans(),
    }
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(TRADE_STRATEGY, min_size=15, max_size=40))
def test_encode_decode_round_trip(spark, trades):
    encoded_df = builders.make_history(spark, trades).select(
        "record_id", encode_trade().alias("payload")
    )
    decoded_rows = sorted(
        decode_trades(encoded_df).collect(), key=lambda row: row.record_id
    )
    assert [repr([row[name] for name in TRADE_COLUMNS]) for row in decoded_rows] == [
        repr([trade[name] for name in TRADE_COLUMNS]) for trade in trades
    ]


def test_filters_do_not_duplicate_json_parsing(spark, tiny_dir):
    plan = get_physical_plan(
        filter_valid_price_and_quantity(
            decode_trades(spark.read.parquet(f"{tiny_dir}/trade_log.parquet"))
        )
    )
    assert (
        plan.count("from_json(StructField(items")
        == plan.count("from_json(StructField(sealed")
        == 1
    )


def is_single_json_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_is_readable_matches_strict_parser_on_fuzzed_messages(spark):
    rng = random.Random(0)
    envelope_fragments = ['],"x":[', '],"sealed":true}', ',"sealed":true}', ',"item":']
    fragments = [*'[]{},:" 1x\\', *envelope_fragments, '"p":1', "null", "NaN", "tru"]

    def mutate_payload(payload):
        noise = "".join(rng.choices(fragments, k=rng.randint(0, 3)))
        offset = rng.randint(0, len(payload))
        return rng.choice(
            [
                payload + noise,
                payload[:offset] + noise,
                payload[:offset] + noise + payload[offset + rng.randint(0, 2) :],
            ]
        )

    payloads = [mutate_payload(rng.choice(list(VALID_MESSAGES))) for _ in range(20_000)]
    readable_flags = collect_column(
        decode_trades(builders.log(spark, payloads)), "is_readable", by="message_id"
    )
    assert [
        payload
        for payload, is_readable in zip(payloads, readable_flags)
        if is_readable != is_single_json_object(payload)
    ] == []
