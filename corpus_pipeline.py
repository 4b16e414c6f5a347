"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Models are trained on
the directory's `documents` and `labels` tables, so a stage's result for a given text does not depend on which
rows earlier stages dropped. The four filter stages preserve the input columns, regardless of their names.
Every stage processes texts without truncation and returns an empty output for an empty input.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from tillwatch.llm.decontamination import BenchmarkOverlap
from tillwatch.llm.language import fit_languages, identify_languages
from tillwatch.llm.packing import Capacity, pack_pieces, split_into_pieces
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.llm.tables import PACKING_END_ID, PACKING_TOKENIZER, read_table
from tillwatch.llm.tokenizing import get_tokenizer_path
from tillwatch.llm.toxicity import calibrate_thresholds, fit_toxicity, score_toxicity
from tillwatch.storage.files import Folder
from tillwatch.storage.scratch import materialize, new_scratch_path

MIN_LANGUAGE_SCORE = 0.4

_SOURCE = "source.txt"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, contains no letters, or scores below `MIN_LANGUAGE_SCORE`.

    A score equal to the minimum is kept. The document's own `lang` is ignored, and duplicate rows get the
    same result. If the data directory has no labelled text to train on, scoring is skipped and only
    texts without letters are dropped.
    """
    model = fit_languages(read_table(spark, sf_dir, "documents"))
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(_select_with_row_struct(docs, "text"), model)
    return predictions_df.where(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxicity at or above their language's threshold (the pooled threshold if `lang` is null).

    Null and empty texts are kept, and duplicate rows get the same result. Without toxic labels, all rows are kept.
    """
    labels_df = read_table(spark, sf_dir, "labels")
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), labels_df)
    scored_df = materialize(
        score_toxicity(
            _select_with_row_struct(docs, "doc_id", "lang", "text"), model
        ).drop("text")
    )
    return scored_df.where(
        col("score") < calibrate_thresholds(scored_df, labels_df).of("lang")
    ).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID (nulls last) in each near-duplicate group.

    Exact duplicate rows collapse to one, and all texts without words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text contains a benchmark item, regardless of ID. Null and empty texts are kept."""
    return BenchmarkOverlap(
        docs, read_table(spark, sf_dir, "benchmark")
    ).clean_documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 4,096 tokens. A null or empty text is encoded as just the end token.

    Returns one row per piece with its position, token `ids` and their checksum; `assemble_sequences` concatenates them.
    """
    capacity = Capacity(tokens=4096)
    pieces_df = split_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, capacity
    )
    packed_df = pack_pieces(pieces_df, capacity).withColumn("ids_crc32", crc32("ids"))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each output to Parquet and reading it back.

    Outputs are written to `work_dir` (default: a new directory in the shared scratch space) and renamed to their
    stage's name only once complete. Rerunning with the same `work_dir` resumes after the last completed stage.
    Raises ValueError if `work_dir` belongs to another data directory. Changes within the same one are not detected.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = Folder(spark, work_dir or new_scratch_path(spark, "pipeline"))
    if work_dir:
        _register_output_source(output_dir, Folder(spark, str(sf_dir)))
    for name, stage in STAGES:
        if not output_dir.has(f"{name}.parquet"):
            temp_name = f"unfinished-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output_dir / temp_name)
            output_dir.move(temp_name, output_dir / f"{name}.parquet")
        docs = read_table(spark, output_dir.path, name)
    return docs


def _register_output_source(output_dir: Folder, source: Folder) -> None:
    """Record the source path in the output directory. Raises ValueError if a different one is already recorded."""
    if not output_dir.has(_SOURCE):
        output_dir.write_text(_SOURCE, source.path)
    if (recorded_source := output_dir.read_text(_SOURCE)) != source.path:
        raise ValueError(
            f"{output_dir.path} holds the results for {recorded_source}, not for {source.path}"
        )


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct of all input columns, so operator output cannot overwrite the originals."""
    return docs.select(*columns, struct("*").alias("row"))
