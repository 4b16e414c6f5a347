"""Table schemas and tokenizer settings for corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.storage.files import literal_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Tokenizer files and their end-of-document token ids.
STORAGE_TOKENIZER = "byte_bpe_50k.json"
STORAGE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet`. Columns follow `SCHEMAS`, but types may be wider."""
    return spark.read.parquet(
        literal_path(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )
