"""Validation of full snapshots against the warehouse before missing keys are treated as deletions."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import IS_CURRENT, aliased_columns
from tillwatch.model import DIMENSIONS, Dimension
from tillwatch.operators.keyed import union_all
from tillwatch.operators.versions import with_entity_key, rename_to_warehouse_columns
from tillwatch.sources.tables import TableSource, open_tables

_KEY_COLUMNS = ["entity", "entity_key"]


def detect_deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that are active in the warehouse but missing from their source's latest snapshot.

    A latest snapshot with no keys is treated as a failed delivery, not a mass deletion, and yields no rows.
    """
    tables = open_tables(spark, data_dir)
    snapshots = _read_snapshot_keys(tables)
    date_exprs = aliased_columns(
        latest="max(snapshot_date)",
        keyed="max(if(entity_key IS NULL, NULL, snapshot_date))",
    )
    missing_conditions = [
        f"(entity = '{entity}' AND NOT last_seen <=> DATE '{latest_date}')"
        for entity, latest_date, latest_date_with_keys in snapshots.groupBy("entity")
        .agg(*date_exprs)
        .collect()
        if latest_date_with_keys == latest_date
    ]
    active_keys = (
        _read_history_keys(tables)
        .where("is_current")
        .selectExpr(*_KEY_COLUMNS, "effective_from")
    )
    return (
        active_keys.unionByName(snapshots, allowMissingColumns=True)
        .groupBy(_KEY_COLUMNS)
        .agg(
            *aliased_columns(
                live_since="max(effective_from)", last_seen="max(snapshot_date)"
            )
        )
        .where(
            f"live_since IS NOT NULL AND ({' OR '.join(missing_conditions) or 'false'})"
        )
    )


def guard_snapshots(
    spark: SparkSession, data_dir: str, max_missing_percent: int = 5
) -> DataFrame:
    """Validate each dimension's snapshot on every delivery day, so a truncated one cannot cause mass deletes.

    A snapshot is accepted if it has keys and is missing at most `max_missing_percent` of the active keys.
    """
    tables = open_tables(spark, data_dir)
    known_keys = (
        _read_history_keys(tables)
        .groupBy(_KEY_COLUMNS)
        .agg(*aliased_columns(is_live="bool_or(is_current)"))
    )
    snapshot_keys = (
        _read_snapshot_keys(tables)
        .groupBy(*_KEY_COLUMNS, "snapshot_date")
        .agg(*aliased_columns(copies="count(*)"))
    )
    count_exprs = aliased_columns(
        row_count="sum(copies)",
        null_keys="sum(if(entity_key IS NULL, copies, 0))",
        distinct_keys="count(entity_key)",
        live_listed="count_if(is_live)",
        unseen_keys="count_if(entity_key IS NOT NULL AND is_live IS NULL)",
    )
    snapshot_counts = (
        snapshot_keys.join(known_keys, _KEY_COLUMNS, "left")
        .groupBy("entity", "snapshot_date")
        .agg(*count_exprs)
    )
    active_counts = known_keys.groupBy("entity").agg(
        *aliased_columns(live_keys="count_if(is_live)")
    )

    entities = ", ".join(f"'{dimension.entity}'" for dimension in DIMENSIONS)
    snapshot_dates = _read_snapshot_keys(tables).select("snapshot_date").distinct()
    return (
        snapshot_dates.selectExpr(
            f"explode(array({entities})) AS entity", "snapshot_date"
        )
        .join(snapshot_counts, ["entity", "snapshot_date"], "left")
        .join(active_counts, "entity", "left")
        .fillna(0)
        .selectExpr(
            "entity",
            "snapshot_date",
            "row_count",
            "null_keys",
            "distinct_keys",
            "live_keys",
            "live_keys - live_listed AS missing_keys",
            "unseen_keys",
            f"distinct_keys > 0 AND 100 * missing_keys <= {max_missing_percent} * live_keys AS accepted",
        )
    )


def compute_missing_key_ratio(
    history: DataFrame, snapshot_keys: DataFrame, dimension: Dimension
) -> float:
    """Return the fraction of active keys in `history` that are missing from `snapshot_keys`."""
    key = dimension.key
    active_keys = (
        history.where(f"{IS_CURRENT} AND {key} IS NOT NULL").select(key).distinct()
    )
    joined = active_keys.join(
        snapshot_keys.selectExpr(key, "true AS listed").distinct(), key, "left"
    )
    return joined.selectExpr("avg(if(listed, 0, 1))").first()[0] or 0.0


def _read_snapshot_keys(tables: TableSource) -> DataFrame:
    return union_all(
        with_entity_key(
            rename_to_warehouse_columns(tables.read(dim.snapshots)),
            dim,
            "snapshot_date",
        )
        for dim in DIMENSIONS
    )


def _read_history_keys(tables: TableSource) -> DataFrame:
    columns = ["effective_from", f"{IS_CURRENT} AS is_current"]
    rows = union_all(
        with_entity_key(tables.read(dim.history), dim, *columns) for dim in DIMENSIONS
    )
    return rows.where("entity_key IS NOT NULL")
