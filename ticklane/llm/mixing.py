"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each source's documents are concatenated in a seeded order, repeated for the allowed number of
epochs, and split into blocks. Output slots go to the sources with the highest quotients
``target / (2 * allocated blocks + 1)``. Shards are filled sequentially in that order, which gives
every shard integer quotas close to the targets. A seeded permutation then selects which of the
source's blocks fills each slot. Documents are sampled evenly, and one per source is truncated.
"""

import heapq
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ticklane.llm.frames import unique_column_name, with_prefix_sum
from ticklane.sources.scratch import materialize

MAX_SOURCES = 100_000

_SEATS_PER_ROW = 4_096
_PLAN_SCHEMA = "source string, place long, source_size long, target double, first_token long, quota long, step long, shift long"


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    ``documents`` holds the input rows with ``source_size``, ``target`` (per source) and ``taken``.
    ``quotas`` holds the number of ``blocks`` per ``shard`` and ``source``. ``pieces`` maps document
    segments to each shard ``slot``: ``tokens`` tokens are read at ``doc_offset`` and placed at ``slot_offset``.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    block_tokens: int


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def list_sources(docs: DataFrame) -> list[str | None]:
    """Return distinct sources sorted by code point, null last. Raises if there are more than ``MAX_SOURCES``."""
    return [
        row.source for row in _collect_source_rows(docs.select("source").distinct())
    ]


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    total: int | None = None,
    max_epochs: int = 3,
    block_tokens: int | None = None,
    shard_blocks: int = 4_096,
    seed: int = 0,
) -> MixResult:
    """Plan a mix of ``total`` tokens (default: the corpus size) from ``doc_id``, ``source`` and ``size``.

    Each source is used at most ``max_epochs`` times; any shortfall is redistributed by weight.
    Blocks hold 2,048 tokens by default, or fewer if that is too coarse for the smallest target.

    Null is a valid source, and sources without a weight get no tokens. A null or negative size
    counts as 0. Duplicate rows and rows with null ids are treated as ordinary documents. Quotient ties
    go to the earlier source. The same rows and seed give the same mix, regardless of storage layout.
    """
    row_id_col = unique_column_name(docs, "mix_row")
    indexed_docs = materialize(
        docs.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    size = F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size")
    doc_sizes = indexed_docs.select(
        F.col(row_id_col).alias("row"), "doc_id", "source", size
    )
    source_sizes = dict(
        _collect_source_rows(doc_sizes.groupBy("source").agg(F.sum("size")))
    )
    limits = [max_epochs * size for size in source_sizes.values()]
    total = sum(source_sizes.values()) if total is None else total
    targets = compute_capped_targets(
        [weights.get(source, 0) for source in source_sizes], limits, total
    )
    block_tokens = block_tokens or _choose_block_tokens(targets)
    quotas = sainte_lague(
        targets,
        round(sum(targets) / block_tokens),
        [-(-limit // block_tokens) for limit in limits],
    )

    # Safe to broadcast: the plan has one row per source, so at most MAX_SOURCES rows.
    plan = F.broadcast(
        docs.sparkSession.createDataFrame(
            _build_plan(source_sizes, targets, quotas, seed), _PLAN_SCHEMA
        )
    )
    slots = _assign_block_slots(plan, shard_blocks)
    # Force a sort-merge join: slots compress well enough that Spark would broadcast them, but they grow with the mix.
    selected_blocks = slots.drop("source").hint("merge")
    segments = _split_into_blocks(doc_sizes, plan, block_tokens, max_epochs, seed).join(
        selected_blocks, ["place", "block"]
    )
    tokens_per_row = segments.groupBy(F.col("row").alias(row_id_col)).agg(
        F.sum("tokens").alias("taken")
    )
    docs_with_usage = (
        indexed_docs.drop("taken")
        .join(tokens_per_row, row_id_col, "left")
        .drop(row_id_col)
    )
    return MixResult(
        _join_plan(
            docs_with_usage.fillna(0, "taken"),
            plan.select("source", "source_size", "target"),
        ),
        slots.groupBy("shard", "source").agg(F.count("*").alias("blocks")),
        segments.select(
            "shard", "slot", "slot_offset", "source", "doc_id", "doc_offset", "tokens"
        ),
        block_tokens,
    )


def resample_documents(
    docs: DataFrame, weights: Mapping[str | None, float], **options: int
) -> DataFrame:
    """Resample whole documents by word count, emitting each row once per use, rounded to the nearest integer."""
    sized_docs = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        F.struct("*").alias("document"),
    )
    sampled = mix_sources(sized_docs, weights, **options).documents.filter(
        F.col("taken") > 0
    )
    num_copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return sampled.withColumn(
        "time", F.explode(F.array_repeat(F.lit(0), num_copies))
    ).select("document.*")


def compute_capped_targets(
    weights: Sequence[float], limits: Sequence[int], total: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each share at its limit and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative.")
    exact_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for index in sorted(
        exact_weights, key=lambda index: limits[index] / exact_weights[index]
    ):
        targets[index] = min(
            Fraction(limits[index]), remaining * exact_weights[index] / remaining_weight
        )
        remaining = remaining - targets[index]
        remaining_weight = remaining_weight - exact_weights[index]
    return targets


def sainte_lague(
    votes: Sequence[Fraction], seats: int, limits: Sequence[int]
) -> list[int]:
    """Allocate each seat to the party with the highest ``votes / (2 * allocated + 1)`` that is below its limit.

    All but a few seats per party are guaranteed by rounding with a conservative divisor, and are allocated up front.
    """
    seats_per_vote = Fraction(max(seats - len(votes), 0)) / (sum(votes) or 1)
    allocated = [
        min(limit, math.floor(vote * seats_per_vote + Fraction(1, 2)))
        for vote, limit in zip(votes, limits)
    ]
    heap: list[tuple[Fraction, int]] = []

    def push_next_quotient(party: int) -> None:
        if votes[party] and allocated[party] < limits[party]:
            heapq.heappush(
                heap, (-Fraction(votes[party]) / (2 * allocated[party] + 1), party)
            )

    for party in range(len(votes)):
        push_next_quotient(party)
    for _ in range(seats - sum(allocated)):
        if heap:
            party = heapq.heappop(heap)[1]
            allocated[party] += 1
            push_next_quotient(party)
    return allocated


def _collect_source_rows(df: DataFrame) -> list[Row]:
    rows = df.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing."
        )
    return rows


def _choose_block_tokens(targets: Sequence[Fraction]) -> int:
    """Choose a block size of up to 2,048 tokens that meets each target within 0.25%, if a million blocks suffice."""
    return min(
        2_048,
        max(1, min(filter(None, targets), default=0) // 200, sum(targets) // 1_000_000),
    )


def _build_plan(
    source_sizes: Mapping[str | None, int],
    targets: Sequence[Fraction],
    quotas: Sequence[int],
    seed: int,
) -> pa.Table:
    """Build one row per source with its allocation and its block permutation, ``(seat * step + shift) % quota``."""
    columns: dict[str, list] = {
        field.split()[0]: [] for field in _PLAN_SCHEMA.split(",")
    }
    first_token = 0
    for index, ((source, size), target, quota) in enumerate(
        zip(source_sizes.items(), targets, quotas)
    ):
        rng = random.Random(f"{seed} {source!r}")
        num_blocks = max(quota, 1)
        while math.gcd(step := rng.randrange(1, 2**62 // num_blocks), num_blocks) > 1:
            pass
        values = (
            source,
            index,
            size,
            float(target),
            first_token,
            quota,
            step,
            rng.randrange(num_blocks),
        )
        for column, value in zip(columns.values(), values):
            column.append(value)
        first_token += size
    return pa.table(columns)


def _join_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    join_key = unique_column_name(df, "planned_source")
    condition = F.col("source").eqNullSafe(F.col(join_key))
    return (
        df.drop(*plan.drop("source").columns)
        .join(plan.withColumnRenamed("source", join_key), condition)
        .drop(join_key)
    )


def _assign_block_slots(plan: DataFrame, shard_blocks: int) -> DataFrame:
    """Assign each output block a ``shard`` and ``slot`` by descending quotient, and select its source ``block``."""
    batch_starts = F.explode(
        F.sequence(F.lit(0), F.col("quota") - 1, F.lit(_SEATS_PER_ROW))
    )
    batches = (
        plan.filter(F.col("quota") > 0)
        .withColumn("seat", batch_starts)
        .repartition("place", "seat")
    )
    seats = batches.withColumn(
        "seat",
        F.explode(
            F.sequence("seat", F.least(F.col("seat") + _SEATS_PER_ROW, "quota") - 1)
        ),
    )
    inverse_quotient = ((2 * F.col("seat") + 1) / F.col("target")).alias("turn")
    block = ((F.col("seat") * F.col("step") + F.col("shift")) % F.col("quota")).alias(
        "block"
    )
    ranked = with_prefix_sum(
        seats.select("source", "place", inverse_quotient, block),
        ["turn", "place"],
        F.lit(1),
        "rank",
    )
    shard = F.expr(f"rank div {shard_blocks}").alias("shard")
    slot = (F.col("rank") % shard_blocks).alias("slot")
    return ranked.select("source", "place", "block", shard, slot)


def _split_into_blocks(
    doc_sizes: DataFrame, plan: DataFrame, block_tokens: int, max_epochs: int, seed: int
) -> DataFrame:
    """Split each document into one segment per epoch and overlapping ``block`` of its source's token stream."""
    hashed = _join_plan(
        doc_sizes.filter(F.col("size") > 0), plan.select("source", "place")
    )
    hashed = hashed.drop("source").withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    with_offsets = with_prefix_sum(
        hashed, ["place", "draw", "size", "row"], F.col("size"), "before"
    ).join(plan, "place")
    start = (
        F.col("epoch") * F.col("source_size") + F.col("before") - F.col("first_token")
    )
    doc_epochs = with_offsets.withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    ).withColumn("start", start)
    blocks = F.sequence(
        F.expr(f"start div {block_tokens}"),
        F.expr(f"(start + size - 1) div {block_tokens}"),
    )
    block_start = F.col("block") * block_tokens
    low = F.greatest("start", block_start)
    high = F.least(F.col("start") + F.col("size"), block_start + block_tokens)
    segment_columns = {
        "slot_offset": low - block_start,
        "doc_offset": low - F.col("start"),
        "tokens": high - low,
    }
    return doc_epochs.withColumn("block", F.explode(blocks)).withColumns(
        segment_columns
    )
