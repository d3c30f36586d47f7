"""Report queries that each run one corpus operator on a data directory with production parameters.

Texts, spans and token ids are reported as digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.bpe import encode
from weirhouse.llm.chats import format_chats
from weirhouse.llm.corpus import DOCUMENT_KEY, select_key_and_text, join_metadata
from weirhouse.llm.decontamination import find_benchmark_matches
from weirhouse.llm.license_texts import BASE_PHRASES
from weirhouse.llm.licenses import scan_licenses
from weirhouse.llm.lsh_forest import LshForest
from weirhouse.llm.near_duplicates import find_near_duplicate_groups
from weirhouse.llm.neighbours import build_index, search_index
from weirhouse.llm.pii import BASE_RECOGNIZERS, detect_pii
from weirhouse.llm.substrings import remove_repeated_spans
from weirhouse.llm.tables import (
    is_held_out,
    read_corpus_table,
    read_documents,
    read_training_labels,
    load_word_tokenizer,
)
from weirhouse.llm.toxicity import THRESHOLD, fit_toxicity
from weirhouse.llm.urls import apply_url_rules
from weirhouse.sources.scratch import materialize

URL_RULES = """VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block')
    AS rules (host, path, verdict)"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and where it mentions the MIT, Apache or General Public License.

    ``score`` is the document's highest coverage of any license template.
    """
    spans = F.col("spans")
    base_spans = F.filter(spans, lambda span: span.template < len(BASE_PHRASES))

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches.label)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans.start).alias("first_word"),
        F.array_max(base_spans.start).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans.coverage), F.lit(0.0)).alias("score"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four base kinds."""
    spans = F.col("spans")
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(matches: Column) -> Column:
        return F.array_join(
            F.transform(
                matches, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched item ids and word count."""
    docs = read_documents(spark, data_dir)
    leaks_df = (
        find_benchmark_matches(docs, read_corpus_table(spark, data_dir, "benchmark"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("matched_words").alias("matched_words"),
            F.bool_or("reparameterized").alias("reparameterized"),
            F.array_join(
                F.sort_array(F.collect_set("item_id")).cast("array<string>"), ","
            ).alias("item_ids"),
        )
    )
    joined_df, metadata = join_metadata(
        select_key_and_text(docs).select(*DOCUMENT_KEY),
        materialize(leaks_df, "leaks"),
        text_hash=F.col("text_hash"),
    )
    return joined_df.select(
        "doc_id",
        metadata.isNotNull().alias("contaminated"),
        F.coalesce(metadata.matched_words, F.lit(0)).alias("matched_words"),
        F.coalesce(metadata.reparameterized, F.lit(False)).alias("reparameterized"),
        F.coalesce(metadata.item_ids, F.lit("")).alias("item_ids"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed, using the rule matching its URL and falling back to its aliases."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, at an 85% similarity threshold on five-word shingles."""
    groups_df = find_near_duplicate_groups(
        read_documents(spark, data_dir), LshForest(percent=85)
    )
    return groups_df.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir))
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the maximal conversations as ChatML, with the spans of the assistant's replies."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return encode(
        read_documents(spark, data_dir), load_word_tokenizer(), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        materialize(build_index(vectors_df), "index"),
        vectors_df.filter("vec_id % 100 = 0"),
        k=10,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated spans of 20 or more words, and hash the remaining text."""
    deduplicated_df = remove_repeated_spans(read_documents(spark, data_dir), window=20)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
