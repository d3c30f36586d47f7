"""All documents in these tests, including their toxic content and PII, are synthetic."""

import random

import pyarrow as pa

from corpus_pipeline import STAGES, run
from tests.llm.support import generate_words, sha256, write_tables
from tests.support import assert_rows, create_session
from weirhouse.llm import arrays, near_duplicates
from weirhouse.llm.tables import load_word_tokenizer
from weirhouse.sources.schemas import create_literal_table, strings
from weirhouse.sources.scratch import materialize

CONFLICTING_COLUMNS = strings("score", "text_hash")
DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    **strings("text", "lang", "source"),
    "n_chars": "bigint",
    **CONFLICTING_COLUMNS,
}


def make_document_row(doc_id, text):
    return doc_id, text, None, "web", None if text is None else len(text), "other", None


def tables(spark, data_dir, document_rows, benchmark_texts):
    return write_tables(
        data_dir,
        documents=create_literal_table(spark, document_rows, DOCUMENT_SCHEMA),
        labels=create_literal_table(spark, [], {"doc_id": "bigint", "toxic": "int"}),
        benchmark=create_literal_table(
            spark, enumerate(benchmark_texts), {"item_id": "bigint", "text": "string"}
        ),
    )


def test_each_stage_processes_the_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {doc_id: " ".join(generate_words(rng, 100)) for doc_id in range(100)}
    benchmark_text = " ".join(generate_words(rng, 30))
    texts |= {doc_id: f"{texts[doc_id]} you stupid idiot" for doc_id in range(10)}
    texts |= {
        11: f"{texts[10]} again",
        12: f"{texts[12]} {benchmark_text}",
        13: "write to me@example.com",
    }
    texts |= {
        14: None,
        15: "",
        16: " ".join(generate_words(rng, 100_000)),
        None: "no id",
    }
    data_dir = tables(
        spark,
        tmp_path,
        [make_document_row(*row) for row in [*texts.items(), (20, texts[20])]],
        [benchmark_text],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), dropped_ids in zip(STAGES, [range(10), [11], [12], []]):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert (
            docs_df.dtypes == list(DOCUMENT_SCHEMA.items())
            and {row.doc_id for row in docs_df.collect()} == texts.keys()
        )
    texts[13] = "write to <EMAIL>"
    assert_rows(docs_df, [make_document_row(*row) for row in texts.items()])

    tokenizer = load_word_tokenizer()
    encoded = {
        doc_id: tokenizer.encode(text or "").ids for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, ids, len(ids), sha256(tokenizer.decode(ids)))
        for doc_id, ids in encoded.items()
    ]
    assert_rows(STAGES[-1][1](spark, docs_df, data_dir), expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run(spark, tables(spark, tmp_path, [], [])).collect() == []


def test_stage_limits_arrow_batch_size(spark):
    session = create_session(spark, {})
    docs_df = session.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    redacted_df = dict(STAGES)["personal_data"](session, docs_df, "")
    batch_sizes_df = redacted_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(size for size, in batch_sizes_df.collect()) < 5 << 20


def test_memory_is_released_after_each_text_batch(monkeypatch):
    events = []
    monkeypatch.setattr(arrays, "release_memory", lambda: events.append("released"))
    for chunk in arrays.iter_text_chunks(
        [pa.record_batch({"text": ["a", "b"]})], limit=1
    ):
        events += chunk["text"].to_pylist()
    assert events == ["a", "b", "released"]


def test_near_duplicate_texts_are_not_broadcast_despite_small_file_size(
    spark, monkeypatch
):
    def has_text_broadcast(node):
        if node.nodeName() == "BroadcastExchange" and {"text", "other_text"} & set(
            node.schema().fieldNames()
        ):
            return True
        return any(
            has_text_broadcast(node.children().apply(i))
            for i in range(node.children().size())
        )

    def materialize_spy(df, label):
        if label == "links":
            broadcast_flags.append(
                has_text_broadcast(
                    df._jdf.queryExecution().executedPlan().initialPlan()
                )
            )
        return materialize(df, label)

    broadcast_flags = []
    shared_text = " ".join(generate_words(random.Random(2), 1000))
    monkeypatch.setattr(near_duplicates, "materialize", materialize_spy)
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", f"concat('{shared_text} ', id) AS text"
    )
    assert near_duplicates.drop_near_duplicates(docs_df).count() == 1
    assert broadcast_flags and not any(broadcast_flags)
