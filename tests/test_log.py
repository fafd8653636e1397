"""Tests for reading and writing the trade log."""

import pytest

from tests import builders
from tests.builders import utc_datetime, collect_rows, make_df, collect_column
from ticklane.operators.wire import decode_trades
from ticklane.settings import session_settings
from ticklane.sources import files
from ticklane.sources.log import (
    LogLocation,
    stream_log,
    from_kafka_records,
    publish,
    read_log,
    to_kafka_records,
)
from ticklane.sources.tables import Table
from ticklane.streaming.run import StreamRun

MESSAGE_SCHEMA = "n int, message string"


def test_kafka_location_builds_source_and_sink_options():
    location = LogLocation.parse("kafka://one:9092,two:9092/trades")
    server_options = {"kafka.bootstrap.servers": "one:9092,two:9092"}
    source_options = {
        "subscribe": "trades",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert location.read_options("latest", 500) == server_options | source_options
    assert location.write_options() == server_options | {"topic": "trades"}
    with pytest.raises(ValueError, match="topic"):
        LogLocation.parse("kafka://one:9092")


def test_kafka_messages_are_sent_unkeyed_and_read_with_unique_ids(spark):
    sent_df = to_kafka_records(
        make_df(spark, MESSAGE_SCHEMA, [(1, '{"s":"é"}')]), ["n"]
    )
    assert sent_df.columns == ["value"] and collect_rows(sent_df) == [
        ('{"s":"é"}'.encode(),)
    ]

    records = [(0, 5, utc_datetime(0), b"a"), (1, 5, utc_datetime(0), b"b")]
    received_df = from_kafka_records(
        make_df(
            spark,
            "partition int, offset bigint, timestamp timestamp, value binary",
            records,
        )
    )
    assert received_df.dtypes == builders.log(spark, []).dtypes
    assert len(set(collect_rows(received_df, "message_id"))) == 2


@pytest.mark.parametrize("scheme", ["", "text:"])
def test_published_messages_round_trip(spark, tmp_path, scheme):
    location = f"{scheme}{tmp_path}/log"
    publish(
        make_df(spark, MESSAGE_SCHEMA, [(1, builders.make_message(s="é\n"))]),
        location,
        ["n"],
    )
    publish(
        make_df(spark, MESSAGE_SCHEMA, [(2, builders.make_message(s="B"))]),
        location,
        ["n"],
    )
    assert collect_rows(decode_trades(read_log(spark, location)), "symbol") == [
        ("B",),
        ("é\n",),
    ]


@pytest.mark.parametrize(
    ("start", "delivered"), [("earliest", [1, 2, 3, 4]), ("latest", [3, 4])]
)
def test_start_position_applies_only_to_first_run(spark, tmp_path, start, delivered):
    location = f"{tmp_path}/log"
    output = Table(spark, f"{tmp_path}/out")
    run = StreamRun(f"{tmp_path}/progress")
    # The third message arrives after the first run, but its log timestamp precedes the last backlog message.
    for first_id, times in ((1, [10, 20]), (3, [15]), (4, [30])):
        builders.log(spark, ["{}"] * len(times), times, first_id).write.parquet(
            location, mode="append"
        )
        run.append_to(
            stream_log(spark, location, run.checkpoint, start), output
        ).awaitTermination()
    assert collect_rows(output.read(), "message_id") == [
        (message_id,) for message_id in delivered
    ]


def make_numbered_messages(spark, numbers):
    return make_df(spark, MESSAGE_SCHEMA, ((n, str(n)) for n in numbers))


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("scheme", ["", "text:"])
def test_stream_reads_all_appends_in_order_with_one_file_per_batch(
    spark, tmp_path, scheme
):
    location = f"{scheme}{tmp_path}/log"
    run = StreamRun(f"{tmp_path}/progress")
    batches = []
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        publish(
            make_numbered_messages(spark, reversed(range(30))),
            location,
            ["n"],
            tag="a-stream",
        )
    publish(make_numbered_messages(spark, range(30)), location, ["n"], tag="a-stream")
    publish(make_numbered_messages(spark, range(30, 40)), location, ["n"])

    def collect_batch(batch_df, tag):
        batches.append(
            [
                int(row[2])
                for row in collect_rows(batch_df, "logged_at", "message_id", "payload")
            ]
        )

    run.each_batch(
        stream_log(spark, location, run.checkpoint, batch_size=1), collect_batch
    ).awaitTermination()
    assert len(batches) == 4 and sum(batches, []) == list(range(40))


def test_ids_and_offsets_continue_after_external_and_concurrent_writes(
    spark, tmp_path, monkeypatch
):
    location = f"{tmp_path}/log"
    original_set_modified = files.set_modified
    builders.log(spark, ["0"]).write.parquet(location)

    def simulate_concurrent_publish(*args):
        monkeypatch.setattr(files, "set_modified", original_set_modified)
        publish(make_numbered_messages(spark, range(1, 10)), location, ["n"])

    monkeypatch.setattr(files, "set_modified", simulate_concurrent_publish)
    publish(make_numbered_messages(spark, range(10, 20)), location, ["n"])
    log_df = read_log(spark, location)
    assert list(map(int, collect_column(log_df, "payload", by="message_id"))) == list(
        range(20)
    )
    assert (
        len(set(collect_rows(log_df, "message_id")))
        == len(set(collect_rows(log_df, "log_shard", "log_offset")))
        == 20
    )


def test_duplicate_text_log_lines_get_unique_ids_across_splits(spark, tmp_path):
    (tmp_path / "landed.jsonl").write_bytes(b"same\n" * 50 + b"\xff\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        actual = collect_rows(
            read_log(spark, f"text:{tmp_path}"), "message_id", "payload"
        )
    assert len(dict(actual)) == 51 and actual[-1][1] == b"\xff"
