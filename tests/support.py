"""Test helpers for writing small input tables and comparing results regardless of row order."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.literals import create_literal_df
from tillwatch.model import (
    BLACKLIST,
    BLACKLIST_FILES,
    DIMENSIONS,
    TRANSACTION_FILES,
    TRANSACTIONS,
    Table,
)
from tillwatch.storage.store import Store

OPEN_END_TIME = datetime(5999, 12, 1)
INPUT_TABLES = [
    TRANSACTION_FILES,
    BLACKLIST_FILES,
    TRANSACTIONS,
    BLACKLIST,
    *(
        table
        for dimension in DIMENSIONS
        for table in (dimension.history, dimension.snapshots)
    ),
]
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    assert set(rows_by_table) <= {table.name for table in INPUT_TABLES}
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in table.types.items()
            }
        )
        records = [
            dict(zip(table.columns, row, strict=True))
            for row in rows_by_table.get(table.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection.execute(statement)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{value:.8e}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def corrupt_other_partitions(store: Store, table: Table, partitions: Iterable) -> None:
    """Corrupt the files of every partition of a test table except `partitions`, so that unexpected reads fail."""
    intact_dirs = {f"part={partition}" for partition in partitions}
    for partition_dir in (
        Path(path.removeprefix("file:")) for path in store.paths(table)
    ):
        for file in (
            partition_dir.glob("*.parquet")
            if partition_dir.name not in intact_dirs
            else ()
        ):
            file.write_bytes(b"not to be read")


def write_workbook(path: Path, rows: Sequence[Sequence]) -> None:
    """Write a minimal Excel workbook, using inline strings in the first column and shared strings elsewhere."""
    shared_strings, sheet_xml = [], ""
    for row_no, row in enumerate(rows, 1):
        cells = ""
        for column, value in zip("ABCDEFGH", row):
            if isinstance(value, str) and column == "A":
                cells += f'<c r="A{row_no}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            elif isinstance(value, str):
                cells += (
                    f'<c r="{column}{row_no}" t="s"><v>{len(shared_strings)}</v></c>'
                )
                shared_strings.append(
                    f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
                )
            elif value is not None:
                cells += f'<c r="{column}{row_no}"><v>{value}</v></c>'
        sheet_xml += f'<row r="{row_no}">{cells}</row>'

    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    relationship = '<Relationship Id="rId7" Target="worksheets/list.xml"/>'
    with ZipFile(path, "w") as book:
        book.writestr(
            "xl/workbook.xml",
            f'<workbook {main_ns} {rels_ns}><sheets><sheet r:id="rId7"/></sheets></workbook>',
        )
        book.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationship}</Relationships>",
        )
        book.writestr(
            "xl/sharedStrings.xml", f"<sst {main_ns}>{''.join(shared_strings)}</sst>"
        )
        book.writestr(
            "xl/worksheets/list.xml",
            f"<worksheet {main_ns}><sheetData>{sheet_xml}</sheetData></worksheet>",
        )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_literal_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
