"""Tests for trade history storage and maintenance."""

import json
from collections import Counter
from pathlib import Path

import pytest

from tests import builders
from tests.builders import INF, NAN, make_message, get_physical_plan, collect_rows
from tests.comparison import assert_matches_sql
from ticklane import schemas
from ticklane.functions.epoch import DAY_MS
from ticklane.plans.history import compaction, copies, queries
from ticklane.plans.history.compaction import CompactionError, compact_history
from ticklane.plans.history.quality import trading_gaps
from ticklane.plans.history.records import backfill_history
from ticklane.settings import session_settings
from ticklane.sources import exports
from ticklane.sources.history import (
    history_table,
    filter_time_range,
    read_histories,
    read_indexes,
    with_trade_date,
    write_indexes,
)
from ticklane.sources.tables import KeyedTable, Table, read_result


def test_backfill_keeps_undated_messages_and_is_idempotent(spark, tmp_path):
    # The second payload is intentionally malformed.
    log_df = builders.log(
        spark, [make_message(T=DAY_MS + 1_999), "broken", make_message(T=2**62)]
    )
    backfill_history(log_df, f"{tmp_path}/trades")
    history_df = backfill_history(log_df, f"{tmp_path}/trades")
    assert collect_rows(
        history_df, "message_id", "original_time", "timestamp", "is_buy"
    ) == [
        (1, DAY_MS + 1_999, "1970-01-02T00:00:01.000Z", 1.0),
        (2, None, None, 0.0),
        (3, 2**62, "+146140482-04-24T15:36:27.000Z", 1.0),
    ]
    backfill_history(log_df, f"{tmp_path}/old_trades")
    assert collect_rows(
        read_histories(spark, str(tmp_path), "trades*"), "record_id", "index_name"
    ) == [(record_id, "trades") for record_id in (1, 2, 3)]


def test_json_export_is_lossless_and_overwrites_previous_export(spark, tmp_path):
    edge_cases = [
        {
            "price": NAN,
            "quantity": -INF,
            "symbol": "",
            "side": None,
            "trade_id": "007",
            "original_time": 2**63 - 1,
        },
        {
            "price": 0.1 + 0.2,
            "quantity": 5e-324,
            "symbol": ' Ａ"\n😀 ',
            "side": "NaN",
            "prediction": 1,
        },
    ]
    history_df = builders.make_history(spark, edge_cases)
    exports.write_json(builders.make_history(spark, [{}] * 3), str(tmp_path))
    exports.write_json(history_df, str(tmp_path))
    assert repr(
        collect_rows(exports.read_json(spark, str(tmp_path), schemas.TRADE_HISTORY))
    ) == repr(collect_rows(history_df))


def test_read_indexes_scans_only_matching_indexes(spark, tmp_path):
    matching = ["trades", "trades_replay", "trades/é 50%+*=x"]
    non_matching = ["trade", "old_trades", "Trades", ""]
    write_indexes(
        builders.make_history(
            spark, ({"index_name": name} for name in matching + non_matching)
        ),
        str(tmp_path),
    )

    result_df = read_indexes(spark, str(tmp_path), "trades*")
    assert collect_rows(result_df, "index_name") == [
        (name,) for name in sorted(matching)
    ]
    assert len(result_df.inputFiles()) == len(matching)
    assert read_indexes(spark, str(tmp_path), "*").count() == len(
        matching + non_matching
    )
    assert read_indexes(spark, str(tmp_path), "trade.").isEmpty()


def test_time_range_filter_is_half_open_and_prunes_partitions(spark, tmp_path):
    times = [None, 0, DAY_MS - 1, DAY_MS, 2 * DAY_MS]
    table = history_table(spark, str(tmp_path))
    table.replace(
        with_trade_date(
            builders.make_history(spark, ({"original_time": time} for time in times))
        )
    )

    assert collect_rows(filter_time_range(table.read(), None, DAY_MS), "record_id") == [
        (2,),
        (3,),
    ]
    assert collect_rows(filter_time_range(table.read(), DAY_MS), "record_id") == [
        (4,),
        (5,),
    ]
    # Corrupt the other date partitions so the scan succeeds only if they are pruned.
    for file in tmp_path.glob("*/*/*.parquet"):
        if "1970-01-02" not in str(file):
            file.write_bytes(b"made-up damage")
    single_day_df = filter_time_range(table.read(), DAY_MS, 2 * DAY_MS)
    assert collect_rows(single_day_df, "record_id") == [(4,)]
    assert "GreaterThanOrEqual(original_time" in get_physical_plan(single_day_df)


def test_replayed_log_contains_all_records(spark, tiny_dir):
    replayed_df = queries.replay_history_to_log(spark, tiny_dir)
    expected_sql = "SELECT record_id, trade_id, original_time, price, quantity, side, symbol FROM trade_history"
    assert_matches_sql(replayed_df.drop("message", "key_list"), expected_sql, tiny_dir)
    assert all(
        ",".join(json.loads(message)) == keys
        for message, keys in collect_rows(replayed_df, "message", "key_list")
    )


def test_dedupe_keeps_first_duplicate_and_null_key_records(spark, tmp_path):
    trades = [
        {"trade_id": "1", "price": NAN, "side": None, "prediction": 1},
        {"trade_id": "1", "price": NAN, "side": None, "index_name": "elsewhere"},
        {"trade_id": "1", "symbol": "B"},
        {"trade_id": "1", "symbol": "B", "quantity": None},
        {"trade_id": None},
        {"trade_id": None},
    ]
    deduped_df = copies.dedupe_history(
        builders.make_history(spark, trades), str(tmp_path)
    )
    assert collect_rows(
        deduped_df, "record_id", "prediction", "copy_count", "has_conflict"
    ) == [
        (1, 1, 2, False),
        (3, None, 2, True),
        (5, None, 1, False),
        (6, None, 1, False),
    ]
    assert collect_rows(
        copies.dedupe_history(deduped_df, str(tmp_path)), "record_id"
    ) == [(1,), (3,), (5,), (6,)]


def test_merge_log_is_idempotent(spark, tmp_path):
    history_df = builders.make_history(
        spark,
        [
            {"trade_id": "1"},
            {"trade_id": "1", "price": 9.0},
            {"trade_id": "2"},
            {"symbol": None},
        ],
    )
    log_df = builders.log(
        spark,
        [
            make_message(i="2", p=None),
            make_message(i="2", p="5"),
            make_message(i="3"),
            make_message(i=None),
        ],
        [9, 1, 1, 1],
    )
    copies.init_keyed_history(history_df, str(tmp_path))

    merged_rows = collect_rows(
        copies.merge_log(log_df, str(tmp_path)), "trade_id", "price", "outcome"
    )
    assert merged_rows == [
        ("1", 1.0, "kept"),
        ("2", None, "updated"),
        ("3", 1.0, "inserted"),
    ]
    copies.init_keyed_history(history_df, str(tmp_path))
    assert collect_rows(
        copies.merge_log(log_df, str(tmp_path)), "trade_id", "price"
    ) == [row[:2] for row in merged_rows]
    assert collect_rows(
        Table(spark, f"{tmp_path}/keyless_records").read(), "record_id"
    ) == [(4,)]
    assert collect_rows(
        KeyedTable(spark, f"{tmp_path}/keyless_messages", ["message_id"]).read(),
        "message_id",
    ) == [(4,)]


def test_trading_gaps_must_exceed_threshold(spark):
    trades = [("A", 0), ("A", 10), ("A", 21), ("", 15), ("", 100_000), ("A", 100_000)]
    history_df = builders.make_history(
        spark, ({"symbol": symbol, "original_time": time} for symbol, time in trades)
    )
    assert collect_rows(
        trading_gaps(history_df, longer_than_ms=10),
        "is_market",
        "symbol",
        "start_ms",
        "end_ms",
    ) == [
        (False, "", 15, 100_000),
        (False, "A", 10, 21),
        (False, "A", 21, 100_000),
        (True, "", 21, 100_000),
    ]


class TestCompaction:
    @pytest.fixture
    def fragmented(self, spark, tmp_path):
        """Return a table with a large first day and undated rows in many small files, and a second day in one file."""
        table = history_table(spark, str(tmp_path))
        for batch_index in range(2):
            times = [*range(60), None, *([DAY_MS] if batch_index else [])]
            trades = (
                {"record_id": batch_index * 100 + n, "original_time": time}
                for n, time in enumerate(times)
            )
            table.append(
                with_trade_date(builders.make_history(spark, trades)).repartition(4)
            )
        return table

    @pytest.mark.parametrize("files_per_commit", [1, 100])
    def test_compacts_to_bounded_files_and_preserves_rows(
        self, spark, fragmented, files_per_commit
    ):
        rows_before = collect_rows(fragmented.read())
        assert compact_history(spark, fragmented.path, 100, files_per_commit) == [
            "1970-01-01",
            "undated",
        ]
        assert (
            collect_rows(fragmented.read())
            == collect_rows(read_result(spark, fragmented.path))
            == rows_before
        )
        assert sorted(
            Counter(
                Path(file).parent.name for file in fragmented.read().inputFiles()
            ).values()
        ) == [1, 1, 2]
        assert compact_history(spark, fragmented.path, file_rows=100) == []

    def test_row_count_mismatch_leaves_table_unchanged(
        self, spark, fragmented, monkeypatch
    ):
        rows_before = collect_rows(fragmented.read())
        monkeypatch.setattr(
            compaction, "_deal_into_files", lambda df, files: df.limit(5)
        )
        with pytest.raises(CompactionError):
            compact_history(spark, fragmented.path)
        assert collect_rows(fragmented.read()) == rows_before

    def test_preserves_concurrent_appends(self, spark, fragmented, monkeypatch):
        original_repartition = compaction._deal_into_files

        def append_then_repartition(df, files):
            fragmented.append(
                with_trade_date(builders.make_history(spark, [{"record_id": 999}]))
            )
            return original_repartition(df, files)

        ids_before = collect_rows(fragmented.read(), "record_id")
        monkeypatch.setattr(compaction, "_deal_into_files", append_then_repartition)
        compact_history(spark, fragmented.path)
        assert collect_rows(fragmented.read(), "record_id") == [*ids_before, (999,)]


def test_dedupe_writes_one_file_per_date_partition(spark, tmp_path):
    history_df = builders.make_history(
        spark, ({"original_time": n % 3 * DAY_MS} for n in range(300))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert len(copies.dedupe_history(history_df, str(tmp_path)).inputFiles()) == 3
