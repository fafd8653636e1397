"""Walk-forward prediction: retrain daily on the preceding days and score each day without look-ahead bias."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ticklane.functions.epoch import DAY_MS, bucket_number, iso_date
from ticklane.operators.concurrency import map_concurrently
from ticklane.operators.series import next_value
from ticklane.plans.learning.forest import Forest, ModelStore, with_prediction
from ticklane.plans.learning.labels import label_trades
from ticklane.schemas import TRAINING_COLUMNS
from ticklane.sources.commits import CommitMode
from ticklane.sources.history import with_trade_date
from ticklane.sources.scratch import scratch_path
from ticklane.sources.tables import Table

_PREDICTION_SCHEMA = (
    "record_id bigint, trade_date date, train_count bigint, target int, prediction int"
)
_MAX_CONCURRENT_DAYS = 3


def walk_forward(
    history: DataFrame,
    output_dir: str,
    training_days: int = 3,
    forest: Forest = Forest(),
) -> DataFrame:
    """Score each day's labelled trades with a forest trained on the preceding days and return all predictions.

    To prevent leakage, training uses only rows whose label was known before the day began, which
    excludes the last trade before midnight. Each day's model is saved in ``models/<date>`` and reused
    on reruns. A day's partition in ``predictions`` is overwritten whenever its labelled trades have
    changed, so the job can safely run on a partial day.
    """
    spark = history.sparkSession
    labelled = _materialize_labels_by_day(history)
    predictions = Table(spark, f"{output_dir}/predictions", partition="day_no")
    committed_states = {
        commit.tag.partition("_")[0]: commit.tag for commit in predictions.commits()
    }
    pending_days = [
        day
        for day in _get_prediction_days(labelled, training_days)
        if committed_states.get(day.date) != day.state
    ]

    def predict_day(day: Row) -> DataFrame:
        store = ModelStore(spark, f"{output_dir}/models/{day.date}")
        if store.exists():
            model = store.load()
        else:
            model = forest.fit(
                labelled.filter(_in_training_window(day.day_no, training_days)),
                "record_id",
            )
            store.publish(model)
        scored = with_prediction(labelled.filter(F.col("day_no") == day.day_no), model)
        train_count = F.lit(day.train_count).cast("bigint").alias("train_count")
        return with_trade_date(scored).select(
            "record_id", "trade_date", train_count, "target", "prediction", "day_no"
        )

    for offset in range(0, len(pending_days), _MAX_CONCURRENT_DAYS):
        batch = pending_days[offset : offset + _MAX_CONCURRENT_DAYS]
        for day, scored in zip(
            batch, map_concurrently(spark, predict_day, batch, _MAX_CONCURRENT_DAYS)
        ):
            with predictions.commit(
                CommitMode.REPLACE_PARTITIONS, day.state
            ) as commit_dir:
                predictions.write_files(scored, commit_dir)
    return (
        predictions.read().drop("day_no")
        if predictions.exists()
        else spark.createDataFrame([], _PREDICTION_SCHEMA)
    )


def _materialize_labels_by_day(history: DataFrame) -> DataFrame:
    """Materialize the labelled trades partitioned by day, so each fit reads only the partitions it needs."""
    labelled = label_trades(history, next_time=next_value("original_time")).select(
        "record_id",
        "original_time",
        *TRAINING_COLUMNS,
        bucket_number("next_time", DAY_MS).alias("label_day_no"),
        bucket_number("original_time", DAY_MS).alias("day_no"),
    )
    table = Table(
        history.sparkSession,
        scratch_path(history.sparkSession, "labelled"),
        partition="day_no",
    )
    table.replace(labelled)
    return table.read()


def _in_training_window(day_no: int, training_days: int) -> Column:
    return F.col("day_no").between(day_no - training_days, day_no - 1) & (
        F.col("label_day_no") < day_no
    )


def _get_prediction_days(labelled: DataFrame, training_days: int) -> list[Row]:
    """Return the days that have both trades to score and training data.

    A day's ``state`` is a fingerprint that changes whenever its output would.
    """
    digest = F.bit_xor(F.xxhash64("record_id", *TRAINING_COLUMNS)).alias("digest")
    partial_stats = labelled.groupBy("day_no", "label_day_no").agg(
        F.count("*").alias("rows"), digest, F.min("original_time").alias("first_ms")
    )
    exploded = partial_stats.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(training_days)))
    )
    day_no = F.col("day_no") + F.col("ahead")
    is_same_day = F.col("ahead") == 0
    daily_stats = exploded.groupBy(day_no.alias("day_no")).agg(
        iso_date(F.min(F.when(is_same_day, F.col("first_ms")))).alias("date"),
        F.bit_xor(F.when(is_same_day, F.col("digest"))).alias("digest"),
        F.sum(F.when(F.col("label_day_no") < day_no, F.col("rows"))).alias(
            "train_count"
        ),
    )
    eligible_days = daily_stats.filter(
        F.col("date").isNotNull() & (F.col("train_count") > 0)
    )
    return sorted(
        eligible_days.withColumn(
            "state", F.concat_ws("_", "date", "train_count", F.hex("digest"))
        ).collect()
    )
