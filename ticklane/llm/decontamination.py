"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of a few tokens selected by a mask. The mask skips some positions, so the seed
tolerates substitutions there. Document seeds are joined to benchmark seeds, and each hit is verified
by comparing the surrounding tokens. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.llm.frames import join_lookup, broadcast_if_small, row_key
from ticklane.operators.barrier import with_column_no_pushdown

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Caps the bit filter at 2 ** _FILTER_BITS 64-bit words, regardless of the number of benchmark seeds.
_FILTER_BITS = 20


@dataclass(frozen=True)
class OverlapConfig:
    """A document matches an item if ``window`` aligned tokens differ in at most ``substitutions`` positions.

    Shorter items use their own length as the window, with proportionally fewer substitutions. Items
    under ``min_tokens`` are skipped because such phrases could occur in any text. Each of the ``masks``
    marks a seed's positions with 1, and together they must guarantee a hit for every qualifying overlap.
    """

    window: int = 16
    substitutions: int = 3
    min_tokens: int = 8
    masks: tuple[str, ...] = ("110111", "11001011")

    def __post_init__(self) -> None:
        if not 0 < self.min_tokens <= self.window <= 32 or any(
            mask[0] + mask[-1] != "11" for mask in self.masks
        ):
            raise ValueError(
                f"Need 0 < min_tokens <= window <= 32, and masks that start and end with 1: {self}"
            )
        shifted_masks = [
            int(mask, 2) << shift for mask in self.masks for shift in range(self.window)
        ]
        for length in range(self.min_tokens, self.window + 1):
            for mismatches in combinations(
                range(length), length * self.substitutions // self.window
            ):
                match_bits = (
                    (1 << length) - 1 - sum(1 << position for position in mismatches)
                )
                if not any(seed & match_bits == seed for seed in shifted_masks):
                    raise ValueError(
                        f"No mask hits {length} tokens with substitutions at {mismatches}."
                    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per distinct document and matching ``benchmark`` item (``item_id``, ``text``).

    The result has ``doc_id``, ``row_key``, ``item_id``, and the ``first_token`` and ``end_token`` that
    bound the verified seeds in the document. Tokens are lowercased runs of letters and digits, so case,
    punctuation and whitespace are ignored. Texts are searched in full. Null and empty texts never
    match, null ids are preserved, and items that share an id are reported as one.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    item_seeds = _extract_seeds(items, config, padding=0).filter(
        F.col("length") >= config.min_tokens
    )
    window = F.least("length", F.lit(config.window))
    min_matches = window - F.floor(window * config.substitutions / config.window)
    index = item_seeds.select(
        "seed",
        "item_id",
        min_matches.alias("needed"),
        _context_tokens(config).alias("expected"),
    )
    index = broadcast_if_small(index.distinct())

    # Apply the bit filter first, so context extraction and the join only process the few seeds that pass.
    bit_filter = index.groupBy(_filter_word_index().alias("word")).agg(
        F.bit_or(_filter_bit_mask()).alias("bits")
    )
    doc_seeds = _extract_seeds(
        docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text"),
        config,
        padding=1,
    )
    is_bit_set = (_filter_word_index() == F.col("word")) & (
        F.col("bits").bitwiseAND(_filter_bit_mask()) != 0
    )
    candidates = doc_seeds.join(
        F.broadcast(bit_filter), is_bit_set, "left_semi"
    ).withColumn("found", _context_tokens(config))
    hits = with_column_no_pushdown(
        candidates.drop("tokens").join(index, "seed"), "agreeing", _match_bitmask()
    )
    verified = hits.filter(_max_window_matches(config) >= F.col("needed"))
    token_bounds = (
        F.min("position").alias("first_token"),
        F.max(F.col("position") + F.col("span")).alias("end_token"),
    )
    return verified.groupBy("doc_id", "row_key", "item_id").agg(*token_bounds)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and the sorted matching ``item_ids``. Duplicate rows get the same values."""
    item_ids = F.sort_array(F.collect_list(F.struct("item_id")))["item_id"]
    matches = (
        find_overlaps(docs, benchmark, config)
        .groupBy("row_key")
        .agg(item_ids.alias("item_ids"))
    )
    flagged = join_lookup(docs, row_key(), matches, "row_key")
    is_contaminated = F.col("item_ids").isNotNull()
    return flagged.withColumns(
        {"contaminated": is_contaminated, "item_ids": F.coalesce("item_ids", F.array())}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that match any benchmark item, leaving the schema unchanged."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, config).select("row_key").distinct()
    )
    return join_lookup(docs, row_key(), contaminated_keys, "row_key", "left_anti")


def _extract_seeds(df: DataFrame, config: OverlapConfig, padding: int) -> DataFrame:
    """Return one row per mask and ``position`` where the mask fits within the text.

    ``tokens`` is padded at both ends with one window of the ``padding`` value. Documents and benchmark
    items use different values, so out-of-bounds positions never match.
    """
    hashes = F.transform(
        F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0),
        lambda token: F.xxhash64(token),
    )
    pad_tokens = F.array_repeat(F.lit(padding).cast("long"), config.window)
    tokenized = df.withColumn("tokens", F.concat(pad_tokens, hashes, pad_tokens)).drop(
        "text"
    )
    length = F.size("tokens") - 2 * config.window
    exploded = tokenized.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0))))
    )

    def seed_columns(mask: str) -> list[Column]:
        indices = (
            config.window + offset for offset, bit in enumerate(mask) if bit == "1"
        )
        return [
            F.xxhash64(
                F.lit(mask), *(F.get("tokens", F.col("position") + i) for i in indices)
            ),
            F.lit(len(mask)),
        ]

    per_mask = F.stack(
        F.lit(len(config.masks)),
        *(column for mask in config.masks for column in seed_columns(mask)),
    )
    seeds = exploded.select("*", length.alias("length"), per_mask.alias("seed", "span"))
    return seeds.filter(F.col("position") + F.col("span") <= F.col("length"))


def _filter_word_index() -> Column:
    return F.shiftrightunsigned("seed", 64 - _FILTER_BITS)


def _filter_bit_mask() -> Column:
    return F.expr("shiftleft(1L, cast(seed & 63 as int))")


def _context_tokens(config: OverlapConfig) -> Column:
    """Return the token slice covering every window that contains the seed's first token."""
    return F.slice("tokens", F.col("position") + 2, 2 * config.window - 1)


def _match_bitmask() -> Column:
    """Return a bitmask with one bit per context position, set where the document and item tokens match."""
    matches = F.zip_with(
        "found",
        "expected",
        lambda doc_token, item_token: (doc_token == item_token).cast("long"),
    )
    return F.aggregate(
        matches, F.lit(0).cast("long"), lambda acc, bit: F.shiftleft(acc, 1) + bit
    )


def _max_window_matches(config: OverlapConfig) -> Column:
    """Return the maximum number of matching tokens in any window of the context."""
    windows = (
        F.shiftright("agreeing", start).bitwiseAND(2**config.window - 1)
        for start in range(config.window)
    )
    return F.array_max(F.array(*map(F.bit_count, windows)))
