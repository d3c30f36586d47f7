"""The abusive words and surrounding text in these tests are synthetic."""

import pickle
import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    write_tables,
    add_conflicting_columns,
)
from tests.support import assert_rows, read_source_rows
from weirhouse.llm.label_model import LabelModel
from weirhouse.llm.queries import toxicity_scores
from weirhouse.llm.toxicity import drop_toxic, fit_toxicity
from weirhouse.sources.schemas import create_literal_table

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
SLURS = [f"grunk{suffix}" for suffix in ("a", "el", "ish", "or", "ul")]


def texts(rng, count, toxic_words=()):
    return [
        " ".join(
            generate_words(rng, rng.randint(30, 120))
            + rng.choices(toxic_words, k=3 if toxic_words else 0)
        )
        for _ in range(count)
    ]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_label_model_recovers_accuracies_and_downweights_correlated_votes():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(50_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.9, 0.8, 0.7, 0.6, 0.5], [0.02, 0.05, 0.02, 0.05, 0.1]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, np.full(len(patterns), np.nan), counts)
    assert model.accuracies == pytest.approx(
        (votes == is_toxic[:, None]).mean(axis=0), abs=0.01
    )
    assert (
        model.parents.tolist() == [0, 1, 2, 3, 4, 4] and model.correlations[4, 5] > 0.99
    )
    assert (
        model.posterior(np.array([[0, 0, 0, 0, 1, 1]], bool), np.array([np.nan]))[0]
        < 0.05
    )


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    rng = random.Random(2)
    toxic_texts = [f"{text} stupid idiot" for text in texts(rng, 100, SLURS)]
    model = fit_toxicity(
        create_documents_df(spark, enumerate(toxic_texts + texts(rng, 900))),
        sample_size=600,
    )
    test_df = create_documents_df(
        spark, enumerate(["wb wc wd", f"wb wc wd {' '.join(SLURS)}", toxic_texts[0]])
    )
    clean_score, slur_score, toxic_score = (
        row[1]
        for row in test_df.select("doc_id", model.score()).orderBy("doc_id").collect()
    )
    assert clean_score < 0.1 and clean_score < slur_score and toxic_score > 0.9
    assert model.voter_accuracies()["insult"] > model.voter_accuracies()["profanity"]


def test_learns_new_words_from_labels_and_drops_only_toxic_rows(strained):
    rng = random.Random(3)
    duplicated_text = f"{texts(rng, 1, SLURS)[0]} bystander witness"
    toxic_texts = texts(rng, 60, SLURS) + [f"{duplicated_text} {i}" for i in range(100)]
    rows = list(enumerate(toxic_texts + texts(rng, 600)))
    labels = [
        *((doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows),
        (0, 0),
        (700, None),
        (None, 1),
        (-1, 1),
    ]
    model = fit_toxicity(
        add_conflicting_columns(
            create_documents_df(strained, rows + EDGE_CASE_ROWS), "toxic votes weight"
        ),
        create_literal_table(strained, labels, LABEL_SCHEMA),
    )
    clean_rows = [
        *enumerate(
            [
                *texts(rng, 50),
                "a bystander and witness",
                " ".join(generate_words(rng, 200_000)),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    test_df = create_documents_df(
        strained, [*clean_rows, *enumerate(texts(rng, 50, [*SLURS, "GRUNKY!"]))]
    )
    filtered_df = drop_toxic(
        add_conflicting_columns(test_df, "score"), pickle.loads(pickle.dumps(model))
    )
    assert_rows(filtered_df, [(*row, "other") for row in clean_rows])


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rng = random.Random(4)
    docs_df = create_documents_df(
        spark, enumerate(texts(rng, 40, SLURS) + texts(rng, 260))
    )

    def compute_scores(subdir, flip_held_out):
        labels = [
            (doc_id, int((doc_id < 40) != (flip_held_out and held_out(doc_id))))
            for doc_id in range(300)
        ]
        data_dir = write_tables(
            tmp_path / subdir,
            documents=docs_df,
            labels=create_literal_table(spark, labels, LABEL_SCHEMA),
        )
        return toxicity_scores(spark, data_dir)

    assert_rows(compute_scores("true", False), compute_scores("flipped", True))


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in toxicity_scores(spark, sample_dir).collect()
    }
    assert all(
        (row.held_out, row.predicted) == (held_out(row.doc_id), row.score >= 0.7)
        for row in predictions.values()
    )
    held_out_labels = [
        row for row in read_source_rows(sample_dir, "labels") if held_out(row["doc_id"])
    ]
    predictions_by_label = [
        [
            predictions[row["doc_id"]].predicted
            for row in held_out_labels
            if row["toxic"] == label
        ]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[1]) >= 0.8
        and np.mean(predictions_by_label[0]) <= 0.02
    )


def test_model_trained_on_empty_input_drops_no_rows(spark):
    model = fit_toxicity(
        create_documents_df(spark, []), create_literal_table(spark, [], LABEL_SCHEMA)
    )
    assert_rows(
        drop_toxic(create_documents_df(spark, EDGE_CASE_ROWS), model), EDGE_CASE_ROWS
    )
