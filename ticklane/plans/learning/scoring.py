"""Batch jobs that apply a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions.numbers import is_finite, parse_number
from ticklane.functions.trades import buy_flag
from ticklane.operators.json_text import with_parsed_json
from ticklane.plans.learning.forest import ModelStore, with_prediction
from ticklane.schemas import FEATURES
from ticklane.sources.exports import write_json
from ticklane.sources.history import history_table, with_trade_date
from ticklane.sources.tables import Table


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's ``is_valid`` flag and its features, which are null for invalid requests.

    A body is valid if it is a JSON object that contains every feature as a finite number, quoted or not.
    """
    fields_ddl = ", ".join(f"{name}: string" for name in FEATURES)
    parsed = with_parsed_json(requests, "given", "body", f"struct<{fields_ddl}>")
    features = parsed.select(
        "request_id", *(parse_number(f"given.{name}").alias(name) for name in FEATURES)
    )
    return features.withColumn("is_valid", is_finite(*FEATURES)).select(
        "request_id",
        "is_valid",
        *(F.when(F.col("is_valid"), F.col(name)).alias(name) for name in FEATURES),
    )


def score_requests(requests: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Score a batch of requests and return each with its prediction, which is null for invalid requests.

    Writes the result to the ``answers`` table, and one JSON response per valid request to ``replies``.
    """
    spark = requests.sparkSession
    scored = with_prediction(
        validate_requests(requests), ModelStore(spark, model_path).load()
    )
    table = Table(spark, f"{output_path}/answers")
    table.replace(
        scored.withColumn(
            "prediction", F.when(F.col("is_valid"), F.col("prediction"))
        ).drop("prediction_ok")
    )
    predictions = table.read()
    write_json(
        predictions.filter("is_valid").select("request_id", "prediction"),
        f"{output_path}/replies",
    )
    return predictions


def rescore_history(history: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Write the history with the saved model's predictions, keeping the previous ones as ``old_prediction``.

    ``output_path`` may be the source of ``history``: the old table stays readable until the write completes.
    """
    spark = history.sparkSession
    trades = with_trade_date(history).withColumns(
        {"old_prediction": F.col("prediction"), "is_buy": buy_flag()}
    )
    table = history_table(spark, output_path)
    table.replace(with_prediction(trades, ModelStore(spark, model_path).load()))
    return table.read()
