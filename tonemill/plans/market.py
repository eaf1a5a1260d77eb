"""Storage for the daily market sentiment index."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.sources.market_index import REVISION_ORDER, daily_index
from tonemill.sources.stored_tables import KeyedTable


class DailyIndex:
    """A table with one index value per day, taken from the most recently fetched response."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["index_day"], REVISION_ORDER)

    def apply(self, payloads: DataFrame) -> None:
        """Upsert a batch of responses. Handles late, out-of-order and duplicate batches."""
        self._table.upsert(daily_index(payloads))

    def read(self) -> DataFrame:
        return self._table.read()
