"""A table of accepted rows paired with a quarantine table for rejected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklane.sources.tables import Table

_DESTINATION_COLUMN = "table"
_ACCEPTED = "accepted"
_QUARANTINE = "quarantine"


class TableWithQuarantine:
    """Two Parquet tables written in one pass and committed atomically, so each row is in exactly one."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        accepted_cols: Sequence[str],
        quarantine_cols: Sequence[str],
    ):
        self.both = Table(spark, path, partition=_DESTINATION_COLUMN)
        self._columns = {_ACCEPTED: accepted_cols, _QUARANTINE: quarantine_cols}

    def route(self, df: DataFrame, is_accepted: Column) -> DataFrame:
        """Label batch or streaming rows with their destination table and null out the columns it does not use."""
        accepted_cols, quarantine_cols = self._columns.values()

        def null_if_unused(name: str) -> Column:
            in_destination = F.when(is_accepted, name in accepted_cols).otherwise(
                name in quarantine_cols
            )
            return F.when(in_destination, F.col(name)).alias(name)

        destination = (
            F.when(is_accepted, _ACCEPTED)
            .otherwise(_QUARANTINE)
            .alias(_DESTINATION_COLUMN)
        )
        return df.select(
            *map(null_if_unused, dict.fromkeys([*accepted_cols, *quarantine_cols])),
            destination
        )

    def replace(self, df: DataFrame, is_accepted: Column) -> None:
        """Overwrite both tables, splitting the rows on ``is_accepted``."""
        self.both.replace(self.route(df, is_accepted))

    def accepted(self) -> DataFrame:
        return self._read(_ACCEPTED)

    def quarantined(self) -> DataFrame:
        return self._read(_QUARANTINE)

    def _read(self, destination: str) -> DataFrame:
        return (
            self.both.read()
            .filter(F.col(_DESTINATION_COLUMN) == destination)
            .select(*self._columns[destination])
        )
