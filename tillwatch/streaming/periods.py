"""Time-based partitioning for streaming state tables."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import timedelta
from math import ceil
from typing import Self

from pyspark.sql import DataFrame

from tillwatch.model import Table
from tillwatch.operators.keyed import fits_broadcast
from tillwatch.storage.store import Store

# Batch cost scales with the data in the affected periods, and each period adds a directory. Live streams
# therefore partition by hour, while replays, whose batches span weeks, partition by day.
HOURLY = timedelta(hours=1)
DAILY = timedelta(days=1)

_MAX_FILES_PER_TASK = 64


def should_repartition_by_period(batch: DataFrame, num_periods: int) -> bool:
    """Return whether a batch covering `num_periods` periods should be repartitioned by period before writing.

    Otherwise each task writes one file per period, which yields small files only if the batch is small
    or covers many periods.
    """
    return num_periods > _MAX_FILES_PER_TASK or fits_broadcast(batch)


@dataclass(frozen=True)
class PeriodCalendar:
    """Maps timestamps to sequentially numbered, fixed-length periods."""

    seconds: int

    @classmethod
    def of(cls, store: Store, period: timedelta) -> Self:
        """Return the store's calendar. The period length is fixed by the store's first batch."""
        return cls(
            store.progress.setdefault("period_seconds", int(period.total_seconds()))
        )

    def period(self, timestamp_expr: str) -> str:
        """Return a SQL expression for the ID of the period containing a timestamp."""
        return f"(CAST({timestamp_expr} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS bigint) DIV {self.seconds})"

    def keeping(self, table: Table, timestamp_expr: str) -> Table:
        """Return a copy of the table definition, partitioned by period."""
        return replace(table, part=self.period(timestamp_expr), gather=True)

    def near(
        self, period_ids: Iterable[int | str], back: timedelta, ahead: timedelta
    ) -> set[int]:
        """Expand `period_ids` to include all periods up to `back` before or `ahead` after them."""
        offsets = range(
            -ceil(back.total_seconds() / self.seconds),
            ceil(ahead.total_seconds() / self.seconds) + 1,
        )
        return {
            int(period_id) + offset for period_id in period_ids for offset in offsets
        }
