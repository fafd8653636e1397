"""Tests for symbol selection from the catalog. All responses, including malformed ones, are synthetic."""

import json

from pyspark.sql import functions as F

from tests import builders
from tests.builders import utc_datetime, collect_rows, make_df
from ticklane import schemas
from ticklane.functions.epoch import DAY_MS
from ticklane.plans.catalog.instruments import read_instruments, upsert_instruments
from ticklane.plans.catalog.membership import universe_changes, with_universe_rank
from ticklane.plans.catalog.universe import (
    UniverseRule,
    get_latest_symbols,
    publish_universe,
)
from ticklane.sources.exports import read_json
from ticklane.sources.landed import read_catalog_files
from ticklane.sources.tables import Table


def make_catalog_entry(symbol, volume="1", **fields):
    return {
        "symbol": symbol,
        "quoteCoin": "USDT",
        "status": "Trading",
        "volume24h": volume,
        **fields,
    }


def make_response_body(*entries, code=0, text="OK"):
    return json.dumps({"retCode": code, "retMsg": text, "result": {"list": entries}})


def make_responses(spark, *timestamped_bodies, first_id=1):
    rows = (
        (response_id, utc_datetime(ms), body)
        for response_id, (ms, body) in enumerate(timestamped_bodies, start=first_id)
    )
    return make_df(spark, schemas.CATALOG_RESPONSES, rows)


def test_publish_universe_ranks_by_numeric_volume_and_records_failures(spark, tmp_path):
    entries = [
        {"symbol": "DDD", "quoteCoin": "USDT", "status": "Trading"},
        make_catalog_entry("CCC", "9"),
        make_catalog_entry("BBB", "1e2"),
        make_catalog_entry("AAA", 9),
        make_catalog_entry("NAN", "NaN"),
        make_catalog_entry("EEE", "500", quoteCoin="usdt"),
        make_catalog_entry("FFF", "900", status="Closed"),
        make_catalog_entry(None, "999"),
        7,
        None,
    ]
    bodies = [
        make_response_body(*entries),
        make_response_body(*entries, code=7, text="Stale"),
        make_response_body(*entries)[:-1],
        make_response_body(code="0"),
        None,
    ]
    universe = publish_universe(
        make_responses(spark, *enumerate(bodies)),
        str(tmp_path),
        UniverseRule(size=4, batch_size=3),
    )

    assert collect_rows(universe) == [
        (1, 1, "BBB", 100.0, 0, "publicTrade.BBB"),
        (1, 2, "CCC", 9.0, 0, "publicTrade.CCC"),
        (1, 3, "AAA", 9.0, 0, "publicTrade.AAA"),
        (1, 4, "DDD", 0.0, 1, "publicTrade.DDD"),
    ]
    assert collect_rows(
        read_json(
            spark,
            f"{tmp_path}/subscriptions",
            "batch_id int, op string, args array<string>",
        )
    ) == [
        (0, "subscribe", ["publicTrade.BBB", "publicTrade.CCC", "publicTrade.AAA"]),
        (1, "subscribe", ["publicTrade.DDD"]),
    ]
    assert collect_rows(
        Table(spark, f"{tmp_path}/failed_replies").read(),
        "response_id",
        "problem",
        "ret_msg",
    ) == [
        (2, "failed", "Stale"),
        (3, "unreadable", None),
        (4, "no_code", "OK"),
        (5, "unreadable", None),
    ]


def test_get_latest_symbols_skips_failed_responses(spark):
    responses = make_responses(
        spark,
        (5, make_response_body(make_catalog_entry("OLD"))),
        (5, make_response_body(make_catalog_entry("A"), make_catalog_entry("B", "2"))),
        (9, make_response_body(code=1)),
    )
    assert get_latest_symbols(responses) == ["B", "A"]
    assert get_latest_symbols(make_responses(spark, (1, None))) == []


def test_reads_responses_from_files(spark, tmp_path):
    (tmp_path / "reply.json").write_text(
        json.dumps(json.loads(make_response_body(make_catalog_entry("A"))), indent=2)
    )
    assert get_latest_symbols(read_catalog_files(spark, str(tmp_path))) == ["A"]


def test_response_without_list_removes_all_symbols(spark):
    responses = make_responses(
        spark,
        (
            0,
            make_response_body(
                make_catalog_entry("A"),
                make_catalog_entry("B"),
                make_catalog_entry("A"),
            ),
        ),
        (1, make_response_body(make_catalog_entry("X"), code=1)),
        (
            3 * DAY_MS,
            make_response_body(make_catalog_entry("B"), make_catalog_entry("C")),
        ),
        (3 * DAY_MS, '{"retCode":0,"result":"none"}'),
    )
    assert collect_rows(universe_changes(responses)) == [
        (1, "A", "entered", 1),
        (1, "B", "entered", 2),
        (3, "A", "left", 1),
        (3, "C", "entered", 2),
        (4, "B", "left", 1),
        (4, "C", "left", 2),
    ]


def test_joins_latest_response_as_of_trade_time(spark):
    responses = make_responses(
        spark,
        (10, make_response_body(make_catalog_entry("X"))),
        (10, make_response_body(make_catalog_entry("A"))),
        (DAY_MS + 0.5, make_response_body(make_catalog_entry("B"))),
    )
    trades = builders.make_history(
        spark,
        (
            {"original_time": time}
            for time in (9, 10, DAY_MS, DAY_MS + 1, 900 * DAY_MS, None)
        ),
    )
    assert collect_rows(
        with_universe_rank(trades, responses),
        "record_id",
        "response_id",
        "volume_rank",
        "in_universe",
    ) == [
        (1, None, None, False),
        (2, 2, 1, True),
        (3, 2, 1, True),
        (4, 3, None, False),
        (5, 3, None, False),
    ]


def test_stale_or_duplicate_response_does_not_overwrite_instrument(spark, tmp_path):
    newer = make_responses(
        spark,
        (
            20,
            make_response_body(
                make_catalog_entry("A", "5"), make_catalog_entry("A", "6")
            ),
        ),
        first_id=2,
    )
    older = make_responses(
        spark,
        (
            10,
            make_response_body(
                make_catalog_entry("A", status="PreLaunch"), {"symbol": "GONE"}
            ),
        ),
    )
    for responses in (newer, older, older):
        upsert_instruments(responses, str(tmp_path))

    def collect_instruments():
        timestamp_columns = {
            name: F.unix_millis(name) for name in ("first_seen", "last_seen")
        }
        return collect_rows(
            read_instruments(spark, str(tmp_path)).withColumns(timestamp_columns)
        )

    assert collect_instruments() == [
        ("A", "USDT", "Trading", 5.0, 10, 20, True),
        ("GONE", None, None, 0.0, 10, 10, False),
    ]
    upsert_instruments(
        make_responses(spark, (30, make_response_body()), first_id=3), str(tmp_path)
    )
    assert [row[-1] for row in collect_instruments()] == [False, False]
