"""Common SQL expressions over the warehouse's standard columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillwatch.model import LIVE, OPEN_END, TOTAL_TYPE

IS_OPEN = f"effective_to = {OPEN_END}"
IS_LIVE = f"deleted_flg = {LIVE}"
IS_CURRENT = f"({IS_OPEN} AND {IS_LIVE})"

# Last-modified timestamp of a row in an operational table.
CHANGE_TIME = "coalesce(update_dt, create_dt)"

IS_SUCCESS = "oper_result = 'SUCCESS'"
IS_REJECT = "oper_result = 'REJECT'"
TRANS_MIDNIGHT = "CAST(to_date(trans_date) AS timestamp_ntz)"

# Null name parts become empty strings, so both separator spaces are always present.
FULL_NAME = "concat_ws(' ', coalesce(last_name, ''), coalesce(first_name, ''), coalesce(patronymic, ''))"


def day_before(timestamp: str) -> str:
    """Return SQL for the end of a version whose successor starts at `timestamp`: the same time one day earlier."""
    return f"({timestamp} - INTERVAL 1 DAY)"


def total(amount: str = "amt", where: str = "true") -> str:
    """Return SQL for the exact sum of a group's amounts, or zero if there are none."""
    return f"CAST(coalesce(sum({amount}) FILTER (WHERE {where}), 0) AS {TOTAL_TYPE})"


def first_matching_label(conditions: dict[str, str]) -> str:
    """Build a CASE expression that returns the label of the first matching condition, or null."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return f"CASE {branches} END"


def nulls_last(columns: Iterable[str]) -> list[str]:
    """Return ascending sort expressions with nulls last. Spark puts nulls first by default."""
    return [f"{column} NULLS LAST" for column in columns]


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names, for `select` and `agg`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]
