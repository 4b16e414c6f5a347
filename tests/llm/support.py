"""Synthetic texts and small table builders for the corpus tests."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.tables import SCHEMAS

TEXT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = tuple("ka lo mi nu pe ra si to vu we".split())
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}

# Synthetic edge cases: whitespace variants, combining marks, wide characters, contractions and special-token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "12 34 ... !!!",
    "a\x00b \x1c\x1f c\u0085 d  e  \n f\u3000 g\u180e h\u200b i",
    "ÉCOLE École İstanbul ΟΔΟΣ. straße \u0301 \u0301",
    "日本語のテキスト。😀 👍🏽 привет, мир!",
    "it's I'LL we've 's ''s x.'t <|endoftext|> <|startoftext|>y",
    "tail  \n\n  head   ",
    "x" * 5000,
]


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'clash' AS {name}" for name in names), "'clash' AS `odd.name`"
    )


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sql(data_dir: str, statement: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(statement).fetchall()


def random_text(
    rng: Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node, numbered from 0, with the smallest node in its connected component."""
    labels, edges = list(range(num_nodes)), list(edges)
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
