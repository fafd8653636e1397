"""Size thresholds for choosing between equivalent plans, read from the Spark session config.

They never affect results: data above a threshold is partitioned further, never truncated.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting and its default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables up to this measured size are broadcast; larger ones use a salted join.
BROADCAST_BYTES = IntSetting("spark.ticklane.broadcastBytes", 32 * 1024 * 1024)

# Approximate minimum rows per block when splitting a long series or a skewed join key.
BLOCK_ROWS = IntSetting("spark.ticklane.blockRows", 20_000)

# Maximum values per group that a single task sorts when computing an exact quantile.
QUANTILE_ROWS = IntSetting("spark.ticklane.quantileRows", 500_000)

# Maximum blocks that a single task splits a series into; longer series are split recursively.
BLOCKS_PER_SPLIT = IntSetting("spark.ticklane.blocksPerSplit", 4_096)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
