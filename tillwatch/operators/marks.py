"""High watermarks that track how far each source has been loaded and select each day's increment.

The comparison is strict, so a late-arriving row with a timestamp at or before the watermark is never
loaded. The blacklist file reconciliation and source drift jobs detect such rows.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwatch.functions.columns import CHANGE_TIME, IS_LIVE, aliased_columns
from tillwatch.model import (
    BLACKLIST,
    BLACKLIST_FILES,
    OPERATIONAL_DIMENSIONS,
    TRANSACTION_FILES,
    TRANSACTIONS,
    Table,
)
from tillwatch.operators.keyed import union_all
from tillwatch.sources.lines import IS_VALID_LINE, parse_lines
from tillwatch.sources.tables import TableSource


@dataclass(frozen=True)
class WatermarkedSource:
    """A source's daily input and warehouse table, each with a SQL expression for the row timestamp.

    A `gated` source loads only rows after its watermark. An ungated source loads all rows and only
    records the watermark.
    """

    name: str
    daily: Table
    day: str
    time: str
    target: Table
    loaded_time: str
    gated: bool = True

    def read_daily(self, tables: TableSource) -> DataFrame:
        """Read the input, adding `source`, `load_date` and `row_time` (null for headers and malformed lines)."""
        df = tables.read(self.daily)
        df = parse_lines(df) if self.daily is TRANSACTION_FILES else df
        metadata_columns = aliased_columns(
            source=f"'{self.name}'", load_date=self.day, row_time=self.time
        )
        return df.select("*", *metadata_columns)


_LINE_TIME = f"if({IS_VALID_LINE}, trans_date, NULL)"
TRANSACTION_SOURCE = WatermarkedSource(
    "transactions",
    TRANSACTION_FILES,
    "file_date",
    _LINE_TIME,
    TRANSACTIONS,
    "trans_date",
    gated=False,
)
BLACKLIST_SOURCE = WatermarkedSource(
    "passport_blacklist",
    BLACKLIST_FILES,
    "file_date",
    "entry_dt",
    BLACKLIST,
    "entry_dt",
)
# Delete markers start at a batch time, not a change time, so they do not advance the watermark.
_LIVE_START = f"if({IS_LIVE}, effective_from, NULL)"
OPERATIONAL_SOURCES = tuple(
    WatermarkedSource(
        dim.entity, dim.snapshots, "extract_date", CHANGE_TIME, dim.history, _LIVE_START
    )
    for dim in OPERATIONAL_DIMENSIONS
)
SOURCES = (TRANSACTION_SOURCE, BLACKLIST_SOURCE, *OPERATIONAL_SOURCES)


def get_loaded_time_range(
    tables: TableSource, sources: Iterable[WatermarkedSource]
) -> DataFrame:
    """Return the `earliest` and latest (`mark`) timestamps for each source with rows in the warehouse."""
    row_times = union_all(
        tables.read(source.target).selectExpr(
            f"'{source.name}' AS source", f"{source.loaded_time} AS row_time"
        )
        for source in sources
    )
    return row_times.groupBy("source").agg(
        *aliased_columns(earliest="min(row_time)", mark="max(row_time)")
    )


def compute_daily_watermarks(
    tables: TableSource, sources: Iterable[WatermarkedSource]
) -> DataFrame:
    """Return `old_mark`, `new_mark` and the count of timestamped `input_rows` per source and load date.

    This does not require running the daily loads. A gated watermark is the running maximum of the daily
    maxima, so one aggregation and a window over the load dates cover all days at once.
    """
    sources = list(sources)
    ungated_names = ", ".join(
        f"'{source.name}'" for source in SOURCES if not source.gated
    )
    inputs = union_all(
        source.read_daily(tables).select("source", "load_date", "row_time")
        for source in sources
    )
    daily_stats = inputs.groupBy("source", "load_date").agg(
        *aliased_columns(latest="max(row_time)", input_rows="count(row_time)")
    )
    initial_watermarks = get_loaded_time_range(tables, sources).selectExpr(
        "source", "mark AS latest"
    )
    window = "OVER (PARTITION BY source ORDER BY load_date NULLS FIRST)"
    watermark_expr = (
        f"CASE WHEN source IN ({ungated_names}) THEN last(latest, true) {window}"
        f" WHEN max(if(load_date IS NULL, latest, NULL)) {window} IS NOT NULL THEN max(latest) {window} END"
    )
    return (
        daily_stats.unionByName(initial_watermarks, allowMissingColumns=True)
        .selectExpr(
            "source", "load_date", "input_rows", f"{watermark_expr} AS new_mark"
        )
        .selectExpr("*", f"lag(new_mark) {window} AS old_mark")
        .where("load_date IS NOT NULL")
    )


def filter_after_watermarks(daily_rows: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Keep the `read_daily` rows strictly after their day's `old_mark` from `compute_daily_watermarks`."""
    previous_watermarks = watermarks.select("source", "load_date", "old_mark")
    return daily_rows.join(previous_watermarks, ["source", "load_date"]).where(
        "row_time > old_mark"
    )
