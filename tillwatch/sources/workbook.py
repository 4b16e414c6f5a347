"""Reader for the first sheet of Excel workbooks, for which Spark has no built-in data source.

A workbook is a non-splittable zip archive, but the format limits a sheet to about a million rows,
so one task per file is bounded work. Tasks only extract cell values as strings; Spark casts them.
"""

import io
import re
import sys
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillwatch.model import TIMESTAMP_TYPE, Table
from tillwatch.storage.files import literal_path

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Excel stores a timestamp as the number of days since this epoch.
_EXCEL_EPOCH = "TIMESTAMP_NTZ '1899-12-30 00:00:00'"


def read_workbooks(
    spark: SparkSession, paths: Sequence[str], layout: Table
) -> DataFrame:
    """Read each sheet's data rows. `row_no` is relative to the header; other columns are mapped by position."""
    files_df = spark.read.format("binaryFile").load(
        [literal_path(path) for path in paths]
    )
    cells_df = files_df.select("content").mapInArrow(
        _parse_workbook_batches, "row_no bigint, cells array<string>"
    )
    columns = [column for column in layout.columns if column != "row_no"]
    cast_exprs = [
        f"{_cast_cell_sql(f'get(cells, {i})', layout.types[name])} AS {name}"
        for i, name in enumerate(columns)
    ]
    return cells_df.selectExpr("row_no", *cast_exprs)


def _cast_cell_sql(cell_expr: str, data_type: str) -> str:
    if data_type != TIMESTAMP_TYPE:
        return f"CAST({cell_expr} AS {data_type})"
    seconds_expr = f"CAST(round(try_cast({cell_expr} AS double) * 86400) AS bigint)"
    return f"coalesce({_EXCEL_EPOCH} + {seconds_expr} * INTERVAL 1 SECOND, CAST({cell_expr} AS {data_type}))"


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"row_no": pa.int64(), "cells": pa.list_(pa.string())})
    for batch in batches:
        for content in batch.column("content"):
            with ZipFile(io.BytesIO(content.as_py())) as workbook:
                rows = _iter_non_empty_rows(workbook)
                header_row_number, _ = next(rows, (0, None))
                data_rows = [
                    {"row_no": row_number - header_row_number, "cells": cells}
                    for row_number, cells in rows
                ]
            yield pa.RecordBatch.from_pylist(data_rows, schema)


def _iter_non_empty_rows(workbook: ZipFile) -> Iterator[tuple[int, list[str | None]]]:
    shared_strings = []
    if "xl/sharedStrings.xml" in workbook.namelist():
        shared_strings = [
            _read_rich_text(item)
            for item in ElementTree.fromstring(workbook.read("xl/sharedStrings.xml"))
        ]
    row_number = 0
    for _, row in ElementTree.iterparse(workbook.open(_get_first_sheet_path(workbook))):
        if not row.tag.endswith("}row"):
            continue
        row_number, cells = int(row.get("r", row_number + 1)), []
        for cell in row.iterfind("{*}c"):
            cells += [None] * (_parse_column_number(cell.get("r", "")) - len(cells) - 1)
            cells.append(_read_cell_text(cell, shared_strings))
        row.clear()
        if any(cell is not None for cell in cells):
            yield row_number, cells


def _get_first_sheet_path(workbook: ZipFile) -> str:
    sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    relationship_id = next(
        value for name, value in sheet.items() if name.endswith("}id")
    )
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    target = next(
        rel.get("Target") for rel in relationships if rel.get("Id") == relationship_id
    )
    return target[1:] if target.startswith("/") else f"xl/{target}"


def _parse_column_number(cell_ref: str) -> int:
    letters = re.match("[A-Z]*", cell_ref).group()
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _read_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        inline_string = cell.find("{*}is")
        return None if inline_string is None else _read_rich_text(inline_string)
    value = cell.findtext("{*}v") or None
    return shared_strings[int(value)] if value and cell.get("t") == "s" else value


def _read_rich_text(element: ElementTree.Element) -> str:
    return "".join(
        node.text or ""
        for node in [*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t")]
    )
