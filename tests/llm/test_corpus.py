import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_rows, iter_plan_nodes
from weirhouse.llm import corpus
from weirhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_materialized,
    select_key_and_text,
    join_metadata,
)
from weirhouse.sources.schemas import create_literal_table
from weirhouse.sources.scratch import materialize

ROWS = [*((doc_id, f"text {doc_id}") for doc_id in range(2000)), *EDGE_CASE_ROWS]


def join_sample_metadata(spark, how):
    docs = materialize(
        add_conflicting_columns(
            create_documents_df(spark, ROWS), "hash facts text_hash"
        )
    )
    subset_df = select_key_and_text(docs).filter(
        "doc_id < 20 OR doc_id IS NULL OR doc_id IN (9001, 9004) OR text LIKE 'one %'"
    )
    return join_metadata(
        docs, materialize(subset_df.select(*DOCUMENT_KEY).distinct()), how
    )[0]


def count_shuffled_texts(df):
    shuffles = (node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange")
    text_shuffles = (node for node in shuffles if "text" in node.schema().fieldNames())
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in text_shuffles
    )


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_non_broadcast_join_shuffles_only_matching_texts(spark, strained, how):
    joined_df = join_sample_metadata(strained, how)
    assert_rows(joined_df, join_sample_metadata(spark, how))
    assert 25 <= count_shuffled_texts(joined_df) <= 40


def test_join_result_is_unchanged_when_keys_exceed_filter_capacity(
    spark, strained, monkeypatch
):
    monkeypatch.setattr(corpus, "USEFUL_KEYS", 10)
    assert_rows(
        join_sample_metadata(strained, "left"), join_sample_metadata(spark, "left")
    )


def test_filter_matches_join_keys_of_narrower_type(strained):
    labels_df = materialize(
        create_literal_table(strained, [(7, 1)], {"doc_id": "int", "toxic": "int"})
    )
    assert_rows(
        join_materialized(create_documents_df(strained, ROWS), labels_df),
        [(7, "text 7", 1)],
    )
