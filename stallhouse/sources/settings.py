"""Warehouse configuration, set at creation and immutable afterwards."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallhouse.tables import Table
from stallhouse.vocabulary import ORDER_KEYS

# Length of the ISO date prefix used as the partition value at each granularity.
PERIOD_LENGTHS = {"year": 4, "month": 7, "day": 10}

# Default partition for rows with a missing or out-of-range timestamp. Sorts after all other periods.
UNDATED = "undated"


@dataclass(frozen=True)
class Settings:
    """Settings for the order fact grain, table partitioning and the erasure log location.

    Partitioning never affects results. Producers can send timestamps with any year, so those before
    ``first_year`` or after ``last_year`` share one partition, which bounds the partition count.

    ``state_partitions`` is the number of state store partitions per stream. It cannot follow the
    session's shuffle partition count, which may be set very high because small ones are coalesced.

    ``erasure_log`` is stored alongside the layers by default. Put it on storage that a restore of
    the warehouse does not roll back.
    """

    order_grain: str = "order"
    period: str = "month"
    first_year: int = 2010
    last_year: int = 2039
    buckets: int = 64
    state_partitions: int = 64
    erasure_log: str | None = None

    def __post_init__(self):
        if self.order_grain not in ORDER_KEYS:
            raise ValueError(f"order_grain must be one of {list(ORDER_KEYS)}")
        if self.period not in PERIOD_LENGTHS:
            raise ValueError(f"period must be one of {list(PERIOD_LENGTHS)}")
        if min(self.buckets, self.state_partitions) < 1:
            raise ValueError("buckets and state_partitions must be at least 1")

    def period_at(self, timestamp: datetime) -> str:
        """Return the lower bound on the partition value of rows at or after ``timestamp``."""
        return timestamp.isoformat()[: PERIOD_LENGTHS[self.period]]

    def period_of(self, timestamp: Column) -> Column:
        """Return the date partition value for a timestamp."""
        date = timestamp.cast("date")
        period = F.substring(date.cast("string"), 1, PERIOD_LENGTHS[self.period])
        return F.when(
            F.year(date).between(self.first_year, self.last_year), period
        ).otherwise(UNDATED)

    def partition_of(self, table: Table) -> Column:
        """Return the table's partition expression: a date period or a hash bucket."""
        if table.bucket_by:
            return F.pmod(F.xxhash64(table.bucket_by), F.lit(self.buckets)).cast(
                "string"
            )
        return (
            self.period_of(F.col(table.period_of))
            if table.period_of
            else F.lit(UNDATED)
        )
