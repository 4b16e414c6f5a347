"""Tests for the physical plan properties needed to scale to large corpora."""

import re

import pytest

from tests.support import get_final_plan
from tillwatch.llm import queries
from tillwatch.llm.language import LanguageModel, identify_languages
from tillwatch.llm.simhash import with_fingerprints
from tillwatch.llm.tables import read_table


@pytest.mark.parametrize(
    "operator, column",
    [
        (with_fingerprints, "fingerprint"),
        (lambda df: identify_languages(df, LanguageModel([], {})), "score"),
    ],
    ids=["fingerprints", "languages"],
)
def test_filter_on_udf_output_prunes_columns_and_evaluates_once_without_shuffle(
    spark, small_tables, operator, column
):
    result_df = operator(read_table(spark, small_tables, "documents"))
    plan = get_final_plan(result_df.where(f"{column} >= 0").select("doc_id", column))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_page_texts_avoids_shuffle_and_formatted_chats_shuffles_once(
    spark, small_tables
):
    assert "Exchange" not in get_final_plan(queries.page_texts(spark, small_tables))
    plan = get_final_plan(queries.formatted_chats(spark, small_tables))
    assert plan.count("Exchange") == 1
    assert not re.search("SinglePartition|NestedLoop|Cartesian", plan)
