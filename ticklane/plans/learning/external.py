"""Score rows with a user-supplied function, such as a call to a prediction service."""

import sys
import threading
import time
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions.numbers import is_finite
from ticklane.schemas import FEATURES

# For example, ``{"prediction": 1}``.
ScorerResponse = Mapping[str, object] | None
# Takes price, quantity and the buy flag.
Scorer = Callable[[float, float, float], ScorerResponse]

TIMEOUT_SECONDS = 1.0
MAX_CONCURRENT_CALLS = 16

_INT_RANGE = range(-(2**31), 2**31)
_FAILED = ("failed", 0)
# With this many hung threads in a worker, the scorer is assumed to be down and rows fail without a call.
_MAX_THREADS = 1_024

# Pickle by value so that executors can run the scoring loop without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class BatchScorer:
    """A scorer that takes up to ``rows`` feature vectors per call and returns a response for each."""

    score: Callable[[list[list[float]]], Sequence[ScorerResponse]]
    rows: int = 1_000


def score_with_fallback(
    df: DataFrame,
    scorer: Scorer | BatchScorer,
    timeout: float = TIMEOUT_SECONDS,
    max_concurrent_calls: int = MAX_CONCURRENT_CALLS,
) -> DataFrame:
    """Score each row of a batch or streaming DataFrame once, keeping the row even if scoring fails.

    ``outcome`` is ``scored``, ``invalid`` (a feature is null or non-finite, so the scorer was not called),
    ``failed`` (the call raised or took longer than ``timeout`` seconds) or ``no_answer``. The
    ``prediction`` is 0 unless the row was scored. Each task runs up to ``max_concurrent_calls`` calls at
    a time, one per thread; pass 1 for a scorer that is not thread-safe or is CPU-bound.
    """
    batch_scorer = (
        scorer
        if isinstance(scorer, BatchScorer)
        else BatchScorer(lambda batch: [scorer(*batch[0])], rows=1)
    )

    def score_batch(batch: list[list[float]]) -> list[tuple[str, int]]:
        return [
            _parse_response(response)
            for response, _ in zip(batch_scorer.score(batch), batch, strict=True)
        ]

    @F.pandas_udf("outcome string, prediction int")
    def score_udf(is_valid: pd.Series, features: pd.DataFrame) -> pd.DataFrame:
        valid_rows = features[is_valid].to_numpy().tolist()
        batches = [
            valid_rows[start : start + batch_scorer.rows]
            for start in range(0, len(valid_rows), batch_scorer.rows)
        ]
        results = _TimeoutExecutor(score_batch, batches, timeout).run(
            max_concurrent_calls
        )
        scores = (
            score
            for batch, result in zip(batches, results)
            for score in result or [_FAILED] * len(batch)
        )
        output_rows = [
            next(scores) if row_is_valid else ("invalid", 0)
            for row_is_valid in is_valid
        ]
        return pd.DataFrame(output_rows, columns=["outcome", "prediction"])

    # Mark the UDF nondeterministic so that the optimizer does not duplicate the call.
    score_column = score_udf.asNondeterministic()(
        is_finite(*FEATURES), F.struct(*FEATURES)
    )
    return (
        df.drop("outcome", "prediction")
        .withColumn("_answer", score_column)
        .select("*", "_answer.*")
        .drop("_answer")
    )


class _TimeoutExecutor:
    """Maps a function over arguments in a thread pool. A call that raises or times out yields None.

    A timed-out call is not interrupted, since it could swallow the interrupt. Its thread is abandoned,
    and a new thread takes over the remaining arguments.
    """

    _POLL_SECONDS = 0.005

    def __init__(self, function: Callable, arguments: Sequence, timeout: float):
        self._function, self._timeout = function, timeout
        self._waiting = deque(enumerate(arguments))
        self._results: list = [None] * len(arguments)
        self._deadlines: dict[threading.Thread, float] = {}

    def run(self, max_concurrent_calls: int) -> list:
        workers: list[threading.Thread] = []
        while True:
            if (
                self._waiting
                and len(workers) < max_concurrent_calls
                and threading.active_count() < _MAX_THREADS
            ):
                workers.append(threading.Thread(target=self._work, daemon=True))
                workers[-1].start()
            if not workers:
                return self._results
            workers[0].join(self._POLL_SECONDS)
            now = time.monotonic()
            workers = [
                thread
                for thread in workers
                if thread.is_alive() and self._deadlines.get(thread, now) >= now
            ]

    def _work(self) -> None:
        thread = threading.current_thread()
        while True:
            try:
                index, argument = self._waiting.popleft()
            except IndexError:
                return
            deadline = self._deadlines[thread] = time.monotonic() + self._timeout
            try:
                result = self._function(argument)
            except Exception:
                result = None
            if time.monotonic() > deadline:
                return
            self._results[index] = result


def _parse_response(response: ScorerResponse) -> tuple[str, int]:
    try:
        prediction = (response or {}).get("prediction")
        if prediction is None:
            return "no_answer", 0
        return ("scored", int(prediction)) if int(prediction) in _INT_RANGE else _FAILED
    except (AttributeError, OverflowError, TypeError, ValueError):
        return _FAILED
