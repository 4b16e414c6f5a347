"""Data quality audits for history tables: invalid intervals, missed changes and orphaned references."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import (
    CHANGE_TIME,
    IS_CURRENT,
    first_matching_label,
    aliased_columns,
)
from tillwatch.model import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    OPERATIONAL_DIMENSIONS,
    TERMINALS,
    TRANSACTIONS,
    Dimension,
)
from tillwatch.operators.intervals import count_interval_errors
from tillwatch.operators.keyed import filter_latest_snapshot, union_all
from tillwatch.operators.versions import (
    normalize_join_key,
    with_entity_key,
    detect_drift,
    rename_to_warehouse_columns,
)
from tillwatch.plans.load.histories import load_history
from tillwatch.session import run_concurrently
from tillwatch.sources.tables import TableSource, open_tables


def audit_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the four history tables with inverted intervals, gaps, overlaps or not exactly one open row."""
    tables = open_tables(spark, data_dir)
    intervals = union_all(
        with_entity_key(tables.read(dim.history), dim, "effective_from", "effective_to")
        for dim in DIMENSIONS
    )
    error_counts = count_interval_errors(
        intervals.where("entity_key IS NOT NULL"), ["entity", "entity_key"]
    )
    return error_counts.where("n_open != 1 OR n_inverted + n_gaps + n_overlaps > 0")


def source_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental loads, then compare with the latest full extracts to find changes the watermarks missed.

    Each mismatched key is labeled 'never_loaded', 'not_live' (although still in the source) or 'stale_values'.
    """
    tables = open_tables(spark, data_dir)
    return union_all(
        run_concurrently(
            spark,
            [
                partial(_detect_drift_after_load, tables, dim)
                for dim in OPERATIONAL_DIMENSIONS
            ],
        )
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values of the report's four foreign keys that match no active row, with their referencing row counts."""
    tables = open_tables(spark, data_dir)
    targets = {
        "transaction_card": CARDS,
        "transaction_terminal": TERMINALS,
        "card_account": ACCOUNTS,
        "account_client": CLIENTS,
    }

    def unpivot_foreign_keys(df: DataFrame, **foreign_keys: str) -> DataFrame:
        pairs = ", ".join(
            f"'{relationship}', CAST({column} AS string)"
            for relationship, column in foreign_keys.items()
        )
        return df.selectExpr(
            f"stack({len(foreign_keys)}, {pairs}) AS (link, ref_value)", "1 AS refers"
        )

    def get_target_keys(relationship: str, dimension: Dimension) -> DataFrame:
        columns = aliased_columns(
            link=f"'{relationship}'",
            ref_value=f"CAST({dimension.key} AS string)",
            is_current=IS_CURRENT,
        )
        keys_df = normalize_join_key(tables.read(dimension.history), dimension).select(
            columns
        )
        return keys_df.where("ref_value IS NOT NULL")

    references = [
        unpivot_foreign_keys(
            tables.read(TRANSACTIONS),
            transaction_card="card_num",
            transaction_terminal="terminal",
        ),
        unpivot_foreign_keys(
            tables.read(CARDS.history).where(IS_CURRENT), card_account="account_num"
        ),
        unpivot_foreign_keys(
            tables.read(ACCOUNTS.history).where(IS_CURRENT), account_client="client"
        ),
    ]
    checks = {
        "null_reference": "ref_value IS NULL",
        "unknown": "is_live IS NULL",
        "not_live": "true",
    }
    # Union and aggregate both sides, so the fact table is reduced to distinct values before the shuffle.
    return (
        union_all(references)
        .unionByName(
            union_all(get_target_keys(*target) for target in targets.items()),
            allowMissingColumns=True,
        )
        .groupBy("link", "ref_value")
        .agg(
            *aliased_columns(
                referring_rows="count(refers)", is_live="bool_or(is_current)"
            )
        )
        .where("referring_rows > 0 AND is_live IS NOT TRUE")
        .selectExpr(
            "link",
            "ref_value",
            f"{first_matching_label(checks)} AS problem",
            "referring_rows",
        )
    )


def _detect_drift_after_load(tables: TableSource, dimension: Dimension) -> DataFrame:
    extract = filter_latest_snapshot(
        rename_to_warehouse_columns(tables.read(dimension.snapshots)), "snapshot_date"
    )
    drift_df = detect_drift(extract, load_history(tables, dimension), dimension)
    return with_entity_key(
        drift_df, dimension, "problem", f"{CHANGE_TIME} AS change_ts"
    )
