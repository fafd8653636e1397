"""Tests for filtering and exploding feed frames. All frames, including malformed ones, are synthetic."""

import json

import pytest

from tests import builders
from tests.builders import utc_datetime, collect_rows, make_df, collect_column
from ticklane.plans.feed.audit import audit_frames
from ticklane.plans.feed.coverage import subscription_coverage
from ticklane.plans.feed.frames import decode_frames, filter_subscribed, explode_trades
from ticklane.schemas import FEED_CONNECTIONS, FEED_FRAMES
from ticklane.sources.landed import frames_from_lines

FRAME_BODIES = [
    '{"topic":"publicTrade.AAA","data":[{"i":"a"},{"i":"b"}]}',
    '{"topic":"publicTrade.XAAA","data":[{"i":"c"}]}',
    '{"topic":"publicTrade.BBB","data":[{"i":"d"}]}',
    '{"topic":"publicTrade.AAA","data":[]}',
    '{"data":{"i":"e"},"topic":"publicTrade.AAA"}',
    '{"op":"subscribe"}',
    '{"topic":"publicTrade.AAA","data":[{"i":"f"}',
    None,
]


@pytest.mark.parametrize(
    ("match", "kept"),
    [("exact", [(1, 0), (1, 1)]), ("suffix", [(1, 0), (1, 1), (2, 0)])],
)
def test_filters_frames_by_connection_subscriptions_without_duplicates(
    spark, match, kept
):
    raw_frames = builders.frames(spark, FRAME_BODIES).union(
        builders.frames(spark, FRAME_BODIES, connection_id=99)
    )
    connections = builders.make_connections(spark, ["AAA", "AAA", None], ["BBB"])
    subscribed_frames = filter_subscribed(decode_frames(raw_frames), connections, match)
    assert collect_rows(explode_trades(subscribed_frames), "frame_id", "pos") == kept


def test_audit_assigns_one_outcome_per_frame(spark):
    raw_frames = builders.frames(spark, FRAME_BODIES)
    raw_frames = raw_frames.union(raw_frames.filter("frame_id = 1")).union(
        builders.frames(spark, FRAME_BODIES[:1], connection_id=99)
    )
    assert collect_rows(
        audit_frames(raw_frames, builders.make_connections(spark, ["AAA", None]))
    ) == [
        (1, "exact", 4, 3, 4),
        (1, "no_topic", 1, 1, 0),
        (1, "suffix_only", 1, 1, 1),
        (1, "unreadable", 2, 2, 0),
        (1, "unsubscribed", 1, 1, 1),
        (99, "unknown_connection", 1, 1, 2),
    ]


@pytest.mark.parametrize(
    "elements",
    [
        [
            {
                "S": "Buy",
                "s": "A",
                "note": 'a"b\né',
                "meta": {"big": 2**70, "tags": [1.5, None]},
            }
        ],
        [{"i": "a"}, None, "text", "12", 12, True, [1]],
        ['{"i":"a string, not an object"}'],
    ],
)
def test_explode_trades_preserves_elements(spark, elements):
    trades = explode_trades(
        decode_frames(builders.frames(spark, [json.dumps({"data": elements})]))
    )
    assert [
        json.loads(text) for text in collect_column(trades, "message", by="pos")
    ] == elements


def test_reads_frames_from_text_files(spark, tmp_path):
    (tmp_path / "frames.jsonl").write_text("\n".join(FRAME_BODIES[:-1]))
    assert (
        explode_trades(
            decode_frames(frames_from_lines(spark.read.text(str(tmp_path))))
        ).count()
        == 4
    )


def test_subscription_is_dead_only_if_other_connections_received_trades_while_open(
    spark,
):
    connection_specs = [
        (1, 10, 20, ["A", "B", "C", "A", None]),
        (2, 20, None, ["B"]),
        (3, 0, None, []),
    ]
    connections = (
        (
            connection_id,
            utc_datetime(opened_ms),
            closed_ms and utc_datetime(closed_ms),
            symbols,
        )
        for connection_id, opened_ms, closed_ms, symbols in connection_specs
    )
    frame_specs = [
        (1, 1, 10, "A"),
        (1, 1, 10, "A"),
        (2, 9, 19, "B"),
        (3, 1, 20, "B"),
        (4, 1, 15, "XC"),
        (5, 2, 9, "C"),
    ]
    frames = (
        (
            frame_id,
            connection_id,
            utc_datetime(received_ms),
            f'{{"topic":"publicTrade.{symbol}","data":[1,2]}}',
        )
        for frame_id, connection_id, received_ms, symbol in frame_specs
    )
    coverage = subscription_coverage(
        make_df(spark, FEED_FRAMES, frames),
        make_df(spark, FEED_CONNECTIONS, connections),
    )
    expected = [
        (1, "A", 2, 0, "active"),
        (1, "B", 0, 2, "dead"),
        (1, "C", 0, 0, "quiet"),
        (2, "B", 0, 2, "dead"),
    ]
    assert collect_rows(coverage) == expected
