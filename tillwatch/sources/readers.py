"""Readers that load delivered files with their declared schemas."""

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import aliased_columns
from tillwatch.functions.literals import create_literal_df
from tillwatch.model import TRANSACTIONS, Table
from tillwatch.operators.keyed import union_all
from tillwatch.sources import lines
from tillwatch.sources.inbox import TRANSACTION_FEED, Delivery, Feed, delivery_columns
from tillwatch.sources.workbook import read_workbooks
from tillwatch.storage.files import Folder, literal_path
from tillwatch.storage.scratch import materialize

TEXT_SCHEMA = "value string"
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_FILE_SCHEMA = "_file string, file_name string, file_date date"

# CSV options for workbook exports. Null is encoded as an empty field and an empty string as "".
EXPORT_OPTIONS = {
    "sep": ";",
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]",
}


class ValidatedLines(NamedTuple):
    """Valid transactions with `file_name` and `file_date` (`good`), and rejected lines to quarantine (`bad`)."""

    good: DataFrame
    bad: DataFrame


def transaction_text(spark: SparkSession, deliveries: Iterable[Delivery]) -> DataFrame:
    """Read all lines of the transaction files in `deliveries`, with the columns of `with_split_metadata`."""
    paths = [
        literal_path(delivery.path)
        for delivery in deliveries
        if delivery.feed is TRANSACTION_FEED
    ]
    if not paths:
        return create_literal_df(
            spark, [], "line_text string, _file string, _split bigint"
        )
    return with_split_metadata(
        spark.read.schema(TEXT_SCHEMA).options(**TEXT_OPTIONS).text(paths)
    )


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a text scan without its LF or CRLF, along with its source file and input split."""
    line_expr = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
    )
    metadata_exprs = [
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split",
    ]
    return text_df.selectExpr(line_expr, *metadata_exprs)


def validate_lines(text_df: DataFrame) -> ValidatedLines:
    """Separate `with_split_metadata` output into valid and rejected lines, without materializing the valid ones.

    Only rejected lines need line numbers, so a first pass keeps just those and each split's line count.
    A header normally fails validation too. Only if one parses as a transaction are all lines numbered
    and materialized.
    """
    reject_exprs = aliased_columns(
        _id="if(reason IS NULL, NULL, _place)",
        line_text="if(reason IS NULL, NULL, line_text)",
    )
    summary_df = materialize(
        lines.parse_lines(
            text_df.selectExpr("*", "monotonically_increasing_id() AS _place")
        )
        .groupBy("_file", "_split", "reason", *reject_exprs)
        .agg(*aliased_columns(_lines="count(*)", _last_id="max(_place)"))
    )
    splits = _collect_split_metadata(summary_df)
    if any(split["has_good_header"] for split in splits):
        parsed_df = number_and_parse(text_df)
        return ValidatedLines(
            lines.select_valid_transactions(parsed_df).drop("line_no"),
            lines.rejected(parsed_df),
        )
    # The second pass joins on the file only, since Spark may split the files differently on this scan.
    files_df = create_literal_df(
        text_df.sparkSession,
        {split["_file"]: split for split in splits}.values(),
        _FILE_SCHEMA,
    )
    valid_df = (
        lines.parse_lines(text_df).where("reason IS NULL").join(files_df, "_file")
    )
    numbered_df = _join_split_metadata(summary_df, splits).selectExpr(
        "*", "_id + _shift AS line_no"
    )
    return ValidatedLines(
        valid_df.select("file_date", "file_name", *TRANSACTIONS.columns),
        lines.rejected(numbered_df),
    )


def number_and_parse(text_df: DataFrame) -> DataFrame:
    """Parse the output of `with_split_metadata`, adding `file_name`, `file_date` and `line_no`.

    Large files are read in many splits, and their lines are numbered without being shuffled. Ids are
    consecutive within a split, so per-split line counts are enough to convert them to line numbers.
    The ids are nondeterministic, so they are materialized before anything is derived from them.
    """
    parsed_df = lines.parse_lines(
        text_df.selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    rejected_text_expr = "if(reason IS NULL, NULL, line_text) AS line_text"
    parsed_df = materialize(
        parsed_df.selectExpr("* EXCEPT (line_text)", rejected_text_expr)
    )
    joined_df = _join_split_metadata(
        parsed_df,
        _collect_split_metadata(
            parsed_df.selectExpr("*", "1 AS _lines", "_id AS _last_id")
        ),
    )
    return joined_df.selectExpr(
        "* EXCEPT (_file, _split, _id, _shift)", "_id + _shift AS line_no"
    )


def _collect_split_metadata(counts_df: DataFrame) -> list[dict]:
    """Collect each split's delivery, id-to-line-number offset (`_shift`) and whether it has a well-formed line 1.

    This collects one row to the driver for each input split that Spark planned.
    """
    agg_exprs = aliased_columns(
        size="sum(_lines)",
        last_id="max(_last_id)",
        first_bad="min(_id) FILTER (WHERE reason IS NOT NULL)",
    )
    split_rows = (
        counts_df.groupBy("_file", "_split")
        .agg(*agg_exprs)
        .selectExpr("*", *delivery_columns("_file"))
        .collect()
    )
    splits, cumulative_lines = [], Counter()
    for split in sorted(
        split_rows, key=lambda split: (len(split._file), split._file, split._split)
    ):
        cumulative_lines[split.file_date, split.file_name] += split.size
        offset = cumulative_lines[split.file_date, split.file_name] - split.last_id
        is_first_split = split.last_id + offset == split.size
        header_parses_as_data = is_first_split and split.first_bad != 1 - offset
        splits.append(
            split.asDict()
            | {"_shift": offset, "has_good_header": header_parses_as_data}
        )
    return splits


def _join_split_metadata(df: DataFrame, splits: list[dict]) -> DataFrame:
    schema = f"{_FILE_SCHEMA}, _split bigint, _shift bigint"
    return df.join(
        create_literal_df(df.sparkSession, splits, schema), ["_file", "_split"]
    )


def get_sheet_layout(feed: Feed) -> Table:
    """Return the schema of the feed's reference files: the row number and the feed's data columns."""
    return Table(
        feed.name,
        {
            name: data_type
            for name, data_type in feed.table.types.items()
            if name != "file_date"
        },
    )


def read_reference_files(
    spark: SparkSession, deliveries: Sequence[Delivery], feed: Feed
) -> DataFrame:
    """Read and union the feed's files in `deliveries`, which may be workbooks or CSV exports."""
    dfs = [
        _read_reference_file(spark, delivery.path, get_sheet_layout(feed)).selectExpr(
            f"DATE '{delivery.file_date}' AS file_date", "*"
        )
        for delivery in deliveries
        if delivery.feed is feed
    ]
    return union_all(dfs) if dfs else create_literal_df(spark, [], feed.table.schema)


def _read_reference_file(spark: SparkSession, path: str, layout: Table) -> DataFrame:
    if path.endswith(".xlsx") and not Folder(spark, path).find("part-*"):
        return read_workbooks(spark, [path], layout)
    # Spark would also read "" as null unless `nullValue` is set to a sentinel that never occurs in the data.
    options = {
        **EXPORT_OPTIONS,
        "nullValue": uuid4().hex,
        "multiLine": "true",
        "mode": "FAILFAST",
    }
    return spark.read.schema(layout.schema).options(**options).csv(literal_path(path))
