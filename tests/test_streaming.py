"""Tests for streaming jobs across multiple micro-batches with injected failures. Messages built here are synthetic."""

import json
from contextlib import contextmanager, suppress
from itertools import count, pairwise

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import builders
from tests.builders import make_message, collect_rows, collect_column
from tests.comparison import assert_matches_sql, run_sql
from ticklane import schemas
from ticklane.functions.epoch import DAY_MS, MINUTE_MS, parse_instant
from ticklane.plans import shared_sql
from ticklane.plans.catalog.universe import get_latest_symbols
from ticklane.plans.history.records import DISPLAY_COLUMNS, to_records
from ticklane.plans.learning.examples import read_examples
from ticklane.plans.learning.forest import Forest, ModelStore, with_prediction
from ticklane.plans.messages.inspection import describe_messages
from ticklane.settings import session_settings
from ticklane.sources import files
from ticklane.sources.commits import MARKERS_DIR
from ticklane.sources.dataset import read_table, table_path
from ticklane.sources.history import history_table
from ticklane.sources.landed import stream_parquet
from ticklane.sources.log import read_log
from ticklane.sources.tables import Table
from ticklane.streaming import (
    aggregates,
    dedupe,
    enrich,
    ingest,
    labels,
    latency,
    leaderboard,
    price_alerts,
    sql,
)
from ticklane.streaming.closed_buckets import ClosedBuckets
from ticklane.streaming.online import OnlineLearner
from ticklane.streaming.run import StreamRun


class StreamingJobDirs:
    """Input, output and checkpoint directories for a streaming job."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.output = f"{folder}/output"
        self.run = StreamRun(f"{folder}/progress")

    def land(self, df, name="log"):
        df.coalesce(1).write.parquet(f"{self.folder}/{name}", mode="append")

    def log(self):
        return stream_parquet(self.spark, f"{self.folder}/log", schemas.TRADE_LOG)

    def frames(self):
        return stream_parquet(self.spark, f"{self.folder}/frames", schemas.FEED_FRAMES)

    def deliver(self, job, messages):
        self.land(messages)
        job(self.log(), self.output, self.run).awaitTermination()

    def deliver_with_crashes(self, job, messages, shuffled=False):
        """Run the job on three batches, in log order unless `shuffled` is set.

        The job fails and restarts after the first commit of batch two and the second commit, if any, of batch three.
        """
        first, *remaining = (
            split_out_of_order(messages)
            if shuffled
            else split_by_event_time(messages, "logged_at")
        )
        self.deliver(job, first)
        for writes, batch_df in enumerate(remaining, start=1):
            with dying_after(writes):
                self.deliver(job, batch_df)
            job(self.log(), self.output, self.run).awaitTermination()


@contextmanager
def dying_after(writes):
    """Inject a failure into a running job right after `writes` commits, before the batch is checkpointed."""
    original_create_text = files.create_text
    commit_counter = count(1)

    def create_then_fail(spark, location, text=""):
        original_create_text(spark, location, text)
        if MARKERS_DIR in location and next(commit_counter) == writes:
            raise ConnectionError("made-up failure")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_text", create_then_fail)
        expected_failure = pytest.raises(
            StreamingQueryException, match="made-up failure"
        )
        # A job that commits once per batch never reaches a second commit, so it may not fail.
        with expected_failure if writes == 1 else suppress(StreamingQueryException):
            yield


def split_by_event_time(df, time_col):
    micros = F.unix_micros(time_col)
    lower, upper = df.agg(F.percentile_approx(micros, [0.4, 0.8])).first()[0]
    return [
        df.filter(micros < lower),
        df.filter(micros.between(lower, upper)),
        df.filter(micros > upper),
    ]


def split_out_of_order(messages):
    """Return three batches: the latest messages first, then the rest split in two by message ID hash."""
    *older, latest = split_by_event_time(messages, "logged_at")
    return [
        latest,
        *(
            older[0].union(older[1]).filter(f"pmod(hash(message_id), 2) = {bucket}")
            for bucket in range(2)
        ),
    ]


@pytest.fixture
def stage(spark, tmp_path):
    return StreamingJobDirs(spark, tmp_path)


@pytest.fixture(scope="module")
def messages(spark, tiny_dir):
    return read_table(spark, tiny_dir, "trade_log")


def fit_constant_model(spark, target):
    return Forest(trees=1, depth=1).fit(
        read_examples(builders.make_csv_lines(spark, [f"1,1,1,{target}"] * 20))
    )


@pytest.fixture(scope="module")
def model_path(spark, tiny_dir, tmp_path_factory):
    store = ModelStore(spark, str(tmp_path_factory.mktemp("model")))
    store.publish(
        Forest(trees=5, depth=4).fit(
            read_examples(read_table(spark, tiny_dir, "training_lines"))
        )
    )
    return store.path


def test_messages_are_scored_and_stored_exactly_once(
    spark, stage, messages, model_path
):
    stage.deliver_with_crashes(
        lambda log, output, run: enrich.enrich_log(log, model_path, output, run),
        messages,
    )
    history = history_table(spark, stage.output)
    expected_df = with_prediction(
        to_records(messages), ModelStore(spark, model_path).load()
    )
    assert repr(collect_rows(history.read())) == repr(collect_rows(expected_df))
    assert len(history.commits()) == 3


def test_scoring_does_not_start_without_model(spark, stage, messages):
    stage.land(messages)
    for job in (enrich.enrich_log, enrich.enrich_with_newest_model):
        with pytest.raises(FileNotFoundError):
            job(stage.log(), f"{stage.folder}/no-model", stage.output, stage.run)


def test_scored_trades_are_written_to_configured_sink(
    spark, stage, messages, model_path
):
    stage.land(messages)
    enrich.enrich_to_sink(
        stage.log(), model_path, "orc", {"path": stage.output}, stage.run
    ).awaitTermination()
    output_df = spark.read.orc(stage.output)
    assert (tuple(output_df.columns), output_df.count()) == (
        DISPLAY_COLUMNS,
        messages.count(),
    )


def test_running_job_loads_new_model_version(spark, stage):
    store = ModelStore(spark, f"{stage.folder}/model")
    store.publish(fit_constant_model(spark, 0))
    stage.land(builders.log(spark, [make_message()]))
    interval_run = StreamRun(stage.run.checkpoint, "100 milliseconds")
    query = enrich.enrich_with_newest_model(
        stage.log(), store.path, stage.output, interval_run
    )
    try:
        query.processAllAvailable()
        store.publish(fit_constant_model(spark, 1))
        stage.land(
            builders.log(spark, [make_message(), make_message(p="NaN")], first_id=2)
        )
        while len(history_table(spark, stage.output).commits()) < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    stored = collect_rows(
        history_table(spark, stage.output).read(),
        "message_id",
        "model_version",
        "prediction",
    )
    assert stored == [(1, 1, 0), (2, 2, 1), (3, 2, 0)]


def test_feed_is_ingested_into_log_and_tap_consumes_it_independently(
    spark, stage, tiny_dir
):
    connections_path = table_path(tiny_dir, "feed_connections")
    log_path = f"{stage.folder}/log"
    tap_run = StreamRun(f"{stage.folder}/tap-progress")
    for batch_index, batch_df in enumerate(
        split_by_event_time(read_table(spark, tiny_dir, "feed_frames"), "received_at")
    ):
        stage.land(batch_df, "frames")
        ingest.ingest_feed(
            stage.frames(), connections_path, log_path, stage.run
        ).awaitTermination()
        if batch_index != 1:
            ingest.tap_log(stage.log(), stage.output, tap_run).awaitTermination()

    subscribed_sql = f"WITH {shared_sql.FEED_TRADES} SELECT * FROM feed_trades WHERE {shared_sql.SUBSCRIBED}"
    trades = run_sql(f"{subscribed_sql} ORDER BY frame_id, pos", tiny_dir).to_pylist()
    expected = [
        (trade["frame_id"], trade["pos"], json.loads(trade["message"]))
        for trade in trades
    ]
    log = read_log(spark, log_path, origin="frame_id bigint, pos int")
    assert [
        (*key, json.loads(payload))
        for *key, payload in collect_rows(log, "frame_id", "pos", "payload")
    ] == expected
    assert collect_rows(Table(spark, stage.output).read()) == collect_rows(
        describe_messages(log)
    )


def test_end_to_end_pipeline_stores_trades_for_symbol_universe(
    spark, stage, tiny_dir, model_path
):
    responses = read_table(spark, tiny_dir, "catalog_responses")
    for batch_df in split_by_event_time(
        read_table(spark, tiny_dir, "feed_frames"), "received_at"
    ):
        stage.land(batch_df, "frames")
        enrich.enrich_feed(
            stage.frames(), responses, model_path, stage.output, stage.run
        ).awaitTermination()

    topic_filter = " OR ".join(
        f"ends_with(topic, '{symbol}')" for symbol in get_latest_symbols(responses)
    )
    expected_sql = f"WITH {shared_sql.FEED_TRADES} SELECT frame_id, pos, symbol, price FROM feed_trades WHERE {topic_filter}"
    history_df = history_table(spark, stage.output).read()
    assert_matches_sql(
        history_df.select("frame_id", "pos", "symbol", "price"), expected_sql, tiny_dir
    )
    assert set(collect_rows(history_df, "prediction")) == {(0,), (1,)}


def test_dedupe_keeps_first_delivery_across_restarts(spark, stage):
    first_batch = [
        make_message(p="2"),
        make_message(p="1"),
        make_message(s="B"),
        make_message(i=None),
        make_message(i=None),
    ]
    with dying_after(1):
        stage.deliver(
            dedupe.dedupe_log, builders.log(spark, first_batch, [9, 5, 5, 5, 5])
        )
    stage.deliver(
        dedupe.dedupe_log,
        builders.log(
            spark,
            [make_message(p="3"), make_message(i="2")],
            [999 * DAY_MS] * 2,
            first_id=6,
        ),
    )

    assert collect_rows(
        dedupe.deduplicated_trades_table(spark, stage.output).read(), "message_id"
    ) == [(2,), (3,), (7,)]
    assert (
        collect_rows(
            dedupe.keyless_messages_table(spark, stage.output).read(), "payload"
        )
        == [(make_message(i=None).encode(),)] * 2
    )


def test_dedupe_prefers_earlier_delivery_from_later_batch_without_storing_rows_in_state(
    spark, stage
):
    stage.deliver(
        dedupe.dedupe_log,
        builders.log(spark, [make_message(p="2"), make_message(i=None)], first_id=2),
    )
    stage.deliver(dedupe.dedupe_log, builders.log(spark, [make_message(p="1")]))
    assert collect_rows(
        dedupe.deduplicated_trades_table(spark, stage.output).read(),
        "message_id",
        "price",
    ) == [(1, 1.0)]
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    with session_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": provider}
    ):
        state_df = spark.read.format("statestore").load(stage.run.checkpoint)
        assert state_df.count() == 1 and "price" not in state_df.schema.simpleString()


def test_state_store_uses_configured_partition_count(spark, stage):
    stage.run = StreamRun(stage.run.checkpoint, state_partitions=3)
    stage.deliver(aggregates.LATEST_PRICES.start, builders.log(spark, [make_message()]))
    assert collect_rows(
        spark.read.format("state-metadata").load(stage.run.checkpoint), "numPartitions"
    ) == [(3,)]


def test_ingestion_preserves_feed_order_and_picks_up_new_connections(spark, stage):
    trades = [make_message(i=str(n), T=n, p=100 + 10 * (n % 2)) for n in range(200)]
    for connection_id, payloads in ((1, trades[:120]), (2, trades[120:])):
        stage.land(
            builders.make_connections(spark, ["A"], ["A"]).filter(
                f"connection_id = {connection_id}"
            ),
            "connections",
        )
        bodies = [
            f'{{"topic":"A","data":[{",".join(payloads[i : i + 4])}]}}'
            for i in range(0, len(payloads), 4)
        ]
        stage.land(
            builders.frames(spark, bodies, connection_id, at_ms=connection_id), "frames"
        )
        ingest_args = (
            f"{stage.folder}/connections",
            f"{stage.folder}/log",
            StreamRun(f"{stage.folder}/ingest"),
        )
        with dying_after(1):
            ingest.ingest_feed(stage.frames(), *ingest_args).awaitTermination()
        ingest.ingest_feed(stage.frames(), *ingest_args).awaitTermination()
        price_alerts.raise_price_alerts(
            stage.log(), stage.output, stage.run
        ).awaitTermination()

    alerts_df = price_alerts.outbox_table(spark, stage.output).read()
    assert collect_rows(alerts_df, "message_id", "original_time") == [
        (n, n) for n in range(1, 200)
    ]
    assert price_alerts.out_of_order_table(spark, stage.output).read().isEmpty()


def test_out_of_order_batch_is_reported(spark, stage, caplog):
    stage.deliver(
        price_alerts.raise_price_alerts,
        builders.log(spark, [make_message(T=5), make_message(T=1)], [10, 30]),
    )
    stage.deliver(
        price_alerts.raise_price_alerts,
        builders.log(spark, [make_message(), make_message(s="B")], [20, 20], 3),
    )
    out_of_order_df = price_alerts.out_of_order_table(spark, stage.output).read()
    assert collect_rows(
        out_of_order_df, "symbol", "trade_count", "first_message_id"
    ) == [("A", 1, 3)]
    assert "breaks the arrival order" in caplog.text


def test_streaming_medians_include_late_trades(spark, stage):
    for first_id, prices in ((1, (1, 2)), (3, (7, 8, 9))):
        late_df = builders.log(
            spark,
            [make_message(p=price) for price in prices],
            [first_id * DAY_MS] * len(prices),
            first_id,
        )
        stage.deliver(aggregates.MEDIAN_PRICES.start, late_df)
    assert collect_rows(aggregates.MEDIAN_PRICES.read(spark, stage.output)) == [
        ("Buy", 0, 5, 7.0)
    ]


def test_outranked_symbol_is_removed_from_leaderboard(spark, stage):
    def job(log, output, run):
        return leaderboard.keep_leaderboard(log, output, run, size=1)

    stage.deliver(job, builders.log(spark, [make_message(s="A")]))
    stage.deliver(job, builders.log(spark, [make_message(s="B")] * 2, first_id=2))
    leaderboard_df = leaderboard.read_leaderboard(spark, stage.output)
    assert collect_rows(leaderboard_df) == [
        (0, 1, "B", False, 2),
        (0, 2, "Other", True, 1),
    ]


def test_late_trade_updates_previous_trade_label_across_days(spark, stage):
    stage.deliver(
        labels.keep_labels,
        builders.log(spark, [make_message(T=0, p=5), make_message(T=9 * DAY_MS, p=6)]),
    )
    assert collect_column(
        labels.LiveLabels(spark, stage.output).read(), "target", by="message_id"
    ) == [1]
    stage.deliver(
        labels.keep_labels,
        builders.log(spark, [make_message(T=4 * DAY_MS, p=4)], first_id=3),
    )
    assert collect_rows(
        labels.LiveLabels(spark, stage.output).read(), "message_id", "target"
    ) == [(1, 0), (3, 1)]


def test_latest_price_persists_across_batches_and_ignores_stale_trades(spark, stage):
    stage.deliver(
        price_alerts.raise_price_alerts,
        builders.log(spark, [make_message(T=10, p=100)]),
    )
    second_batch = [
        make_message(T=9, p=500),
        make_message(T=10, p=103),
        make_message(T=11, p=104),
    ]
    stage.deliver(
        price_alerts.raise_price_alerts, builders.log(spark, second_batch, first_id=2)
    )
    assert collect_rows(
        price_alerts.outbox_table(spark, stage.output).read(),
        "message_id",
        "previous_price",
    ) == [(3, 100.0)]


class TestClosedBuckets:
    @staticmethod
    def job(log, output, run):
        return ClosedBuckets(log.sparkSession, output).start(log, run)

    def test_bucket_closes_after_allowed_lateness(self, spark, stage):
        buckets = ClosedBuckets(spark, stage.output)
        deadline_ms = 15 * MINUTE_MS - 1
        early_and_on_time = [make_message(T=DAY_MS), make_message(T=5 * MINUTE_MS - 1)]
        stage.deliver(
            self.job, builders.log(spark, early_and_on_time, [0, deadline_ms])
        )
        assert buckets.closed.read().isEmpty()

        on_time_and_late = [make_message(T=5 * MINUTE_MS - 1)] * 2
        stage.deliver(
            self.job,
            builders.log(
                spark, on_time_and_late, [deadline_ms, deadline_ms + 1], first_id=3
            ),
        )
        assert collect_rows(buckets.closed.read()) == [("A", 0, 2)]
        assert collect_rows(buckets.open.read()) == [("A", DAY_MS, 1)]
        assert collect_rows(buckets.late.read(), "message_id") == [(4,)]

    def test_each_bucket_is_published_once(self, spark, stage, messages, tiny_dir):
        stage.deliver_with_crashes(self.job, messages)
        buckets = ClosedBuckets(spark, stage.output)
        buckets.finish()
        buckets.finish()
        assert_matches_sql(buckets.closed.read(), sql.STREAM_CLOSED_BUCKETS, tiny_dir)
        assert buckets.open.read().isEmpty()


def test_latency_join_matches_regardless_of_arrival_order(spark, stage):
    def run_latency_job():
        latency.start_latency_stream(
            stage.frames(), stage.log(), stage.output, stage.run
        ).awaitTermination()

    now = parse_instant("2025-04-02")
    stage.land(
        builders.log(spark, [make_message()] * 2, [now - 600_001, now - 600_000])
    )
    stage.land(builders.frames(spark, [None], at_ms=now), "frames")
    run_latency_job()
    stage.land(
        builders.frames(
            spark,
            [f'{{"data":[{make_message(i="other")},{make_message()}]}}'],
            at_ms=now,
        ),
        "frames",
    )
    stage.land(
        builders.log(
            spark, [make_message()] * 2, [now + 600_000.9, now + 600_001], first_id=3
        )
    )
    with dying_after(1):
        run_latency_job()
    run_latency_job()
    matched = collect_rows(
        latency.latency_table(spark, stage.output).read(),
        "pos",
        "message_id",
        "latency_ms",
    )
    assert matched == [(1, 2, -600_000), (1, 3, 600_000)]


@pytest.mark.usefixtures("tight_limits")
def test_latency_join_matches_duplicate_burst_arriving_days_late(spark, stage):
    def run_latency_job(frames, log):
        stage.land(frames, "frames")
        stage.land(log)
        latency.start_latency_stream(
            stage.frames(), stage.log(), stage.output, stage.run
        ).awaitTermination()

    body = f'{{"data":[{make_message()}]}}'
    run_latency_job(
        builders.frames(spark, [body], at_ms=9 * DAY_MS),
        builders.log(spark, [make_message()], [9 * DAY_MS]),
    )
    run_latency_job(
        builders.frames(spark, [body] * 20),
        builders.log(spark, [make_message()] * 30, first_id=2),
    )
    pairs = collect_rows(
        latency.latency_table(spark, stage.output).read(), "frame_id", "message_id"
    )
    assert pairs == [
        (1, 1),
        *(
            (frame_id, message_id)
            for frame_id in range(1, 21)
            for message_id in range(2, 32)
        ),
    ]


def test_online_scores_use_only_data_from_earlier_periods(
    spark, stage, messages, tiny_dir
):
    learner = OnlineLearner(spark, stage.output)
    stage.deliver_with_crashes(
        lambda log, output, run: learner.start(log, run), messages
    )

    valid_trades_sql = f"""WITH {shared_sql.LOG_TRADES}
        SELECT message_id, symbol, price, {shared_sql.IS_BUY} AS is_buy, logged_ms // {learner.period_ms} AS period,
            CASE WHEN {shared_sql.HAS_VALID_PRICE_AND_QUANTITY} THEN ln(price) + ln(quantity) END AS x
        FROM log_trades WHERE symbol IS NOT NULL AND original_time IS NOT NULL AND {shared_sql.FINITE_FEATURES}
        ORDER BY symbol, original_time, trade_id NULLS FIRST, message_id"""
    trades, seen_ids, label_by_id, updates, expected_scores = (
        run_sql(valid_trades_sql, tiny_dir).to_pylist(),
        set(),
        {},
        [],
        {},
    )
    for batch_df in split_by_event_time(messages, "logged_at"):
        new_ids = {message_id for (message_id,) in collect_rows(batch_df, "message_id")}
        seen_ids |= new_ids
        for trade, next_trade in pairwise(
            trade for trade in trades if trade["message_id"] in seen_ids
        ):
            is_changed = trade["symbol"] == next_trade["symbol"] and new_ids & {
                trade["message_id"],
                next_trade["message_id"],
            }
            if is_changed and trade["x"] is not None:
                example = (
                    trade["is_buy"],
                    max(trade["period"], next_trade["period"]),
                    trade["x"],
                )
                updates += (
                    [(*example, label_by_id[trade["message_id"]], -1)]
                    if trade["message_id"] in label_by_id
                    else []
                )
                label_by_id[trade["message_id"]] = int(
                    next_trade["price"] > trade["price"]
                )
                updates.append((*example, label_by_id[trade["message_id"]], 1))
        side, period, x, y, signs = np.array(updates).T
        for trade in (
            trade
            for trade in trades
            if trade["message_id"] in new_ids and trade["x"] is not None
        ):
            weight = signs * ((side == trade["is_buy"]) & (period < trade["period"]))
            mean = weight @ x / max(weight.sum(), 1)
            slope = weight * (x - mean) @ y / (weight @ (x - mean) ** 2 + 2)
            probability = np.clip(
                (weight @ y + 1) / (weight.sum() + 2) + slope * (trade["x"] - mean),
                0,
                1,
            )
            expected_scores[trade["message_id"]] = (
                weight.sum(),
                pytest.approx(probability, abs=1e-9),
            )

    targets = {
        row["message_id"]: row["target"]
        for row in run_sql(sql.STREAM_LABEL_TRADES, tiny_dir).to_pylist()
    }
    expected = [
        (message_id, *expected_scores[message_id], targets.get(message_id))
        for message_id in sorted(expected_scores)
    ]
    assert (
        collect_rows(
            learner.read(), "message_id", "learned_count", "probability", "target"
        )
        == expected
    )
    positive_rate, accuracy = (
        learner.read()
        .agg(F.avg("target"), F.avg(F.expr("int(prediction = target)")))
        .first()
    )
    assert accuracy > max(positive_rate, 1 - positive_rate)
