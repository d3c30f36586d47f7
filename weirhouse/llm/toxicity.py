"""Score texts for toxicity with a classifier trained by weak supervision.

Lexicon and pattern voters (labelling functions) are applied to every text in the corpus. A generative
label model estimates the voters' accuracies and correlations from all the votes, and converts each
text's votes into a soft label. A linear classifier over words and stems is then fitted to those soft
labels, which lets it learn abusive words that no voter covers.

Manual labels are optional. They add lexicons for any language and anchor the label model.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.arrays import get_lengths, to_list_array, counts_to_offsets
from weirhouse.llm.corpus import apply_arrow_udf, join_materialized, select_key_and_text
from weirhouse.llm.label_model import LabelModel, sigmoid
from weirhouse.llm.terms import TermBatch, find_toxic_terms
from weirhouse.llm.voters import DENSITY_THRESHOLD, LEXICONS, PATTERNS, VoterEnsemble
from weirhouse.operators.lookup import lookup
from weirhouse.sources.schemas import empty
from weirhouse.sources.scratch import materialize, materialized

THRESHOLD = 0.7
# Minimum precision for a new term, on the manually labelled data and on the stratified sample respectively.
LABELLED_PRECISION, SAMPLED_PRECISION = 0.7, 0.95
FEATURES_TYPE = pa.list_(pa.struct({"index": pa.int32(), "value": pa.float32()}))
# Features present for every text: intercept, text length, and the count and density of lexicon matches.
NUM_SHARED_FEATURES = 4
PRIOR_LOG_ODDS = -3.0
TERM_PENALTY = 1.0
SHARED_PENALTY = 0.01
TRAINING_STEPS = 400


@dataclass(frozen=True)
class Featurizer:
    """Converts texts to sparse vectors: the shared features, then the log-scaled count of each lexicon term."""

    voters: VoterEnsemble

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        terms = TermBatch(texts)
        rows, indices, term_counts = terms.uses(self.voters.terms)
        _, match_counts, match_density = self.voters.listed(terms)
        shared_features = [
            np.ones(len(texts)),
            np.log10(1 + terms.lengths),
            np.log2(1 + match_counts),
            np.tanh(match_density / DENSITY_THRESHOLD),
        ]
        rows = np.concatenate(
            [np.tile(np.arange(len(texts)), NUM_SHARED_FEATURES), rows]
        )
        indices = np.concatenate(
            [
                np.repeat(np.arange(NUM_SHARED_FEATURES), len(texts)),
                NUM_SHARED_FEATURES + indices,
            ]
        )
        values = np.concatenate([*shared_features, np.log2(1 + term_counts)])
        order = np.argsort(rows, kind="stable")
        columns = indices[order].astype(np.int32), values[order].astype(np.float32)
        return to_list_array(
            counts_to_offsets(np.bincount(rows)),
            pa.StructArray.from_arrays(columns, type=FEATURES_TYPE.value_type),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier and the label model that produced its training labels. Instances are picklable."""

    label_model: LabelModel
    featurizer: Featurizer
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, based only on its full, untruncated content.

        A null text gets the same low score as an empty one.
        """
        return apply_arrow_udf(self._scores, pa.float64(), text)

    def voter_accuracies(self) -> dict[str, float]:
        """Return each voter's accuracy as estimated by the label model."""
        return dict(
            zip(self.featurizer.voters.names, self.label_model.accuracies.tolist())
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        rows, indices, values = _to_coo_arrays(self.featurizer(texts))
        return pa.array(sigmoid(np.bincount(rows, self.weights[indices] * values)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_size: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model. The lexicons and the label model use the full corpus.

    Duplicate texts are counted once, and other columns are ignored. If the corpus has no text, the
    model scores everything as clean.

    Args:
        labels: ``doc_id`` and ``toxic`` (0 or 1). Rows with a null are ignored, and a text with
            conflicting labels is treated as toxic.
        sample_size: maximum number of texts used to fit the linear classifier. They are sampled by
            hash, half from texts flagged by a voter or label and half from the rest.
    """
    spark = docs.sparkSession
    docs = select_key_and_text(docs)
    if labels is None:
        labels = empty(spark, {"doc_id": "long", "toxic": "int"})
    max_label = F.max(F.col("toxic").cast("double")).alias("toxic")
    labels = materialize(
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(max_label),
        "labels",
    )
    terms_from_labels = find_toxic_terms(
        join_materialized(docs, labels), LABELLED_PRECISION
    )
    voters = VoterEnsemble(lexicons, patterns, terms_from_labels)

    votes_df = docs.select(
        "doc_id",
        "text_hash",
        apply_arrow_udf(voters.vote, pa.int64(), "text").alias("votes"),
    )
    votes_df = (
        lookup(votes_df, labels, ["doc_id"], spread_by="text_hash")
        .groupBy("text_hash", "votes")
        .agg(max_label)
    )
    votes_df = materialize(votes_df, "votes")
    vote_counts = (
        votes_df.groupBy("votes", "toxic")
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("toxic", "ascending")])
    )
    label_model = LabelModel.fit(
        *_extract_votes_and_labels(voters, vote_counts), vote_counts["count"].to_numpy()
    )

    sampled_votes = _draw_stratified_sample(votes_df, sample_size)
    posterior = pa.array(
        label_model.posterior(*_extract_votes_and_labels(voters, sampled_votes))
    )
    soft_labels_df = spark.createDataFrame(
        sampled_votes.select(["text_hash", "weight"]).append_column("toxic", posterior)
    )
    with materialized(
        docs.join(F.broadcast(soft_labels_df), "text_hash").dropDuplicates(
            ["text_hash"]
        )
    ) as sample_df:
        terms_from_sample = find_toxic_terms(sample_df, SAMPLED_PRECISION)
        featurizer = Featurizer(
            VoterEnsemble(
                lexicons, patterns, np.union1d(terms_from_labels, terms_from_sample)
            )
        )
        features = apply_arrow_udf(featurizer, FEATURES_TYPE, "text").alias("features")
        examples = (
            sample_df.select("text_hash", "toxic", "weight", features)
            .toArrow()
            .sort_by("text_hash")
        )
    return ToxicityModel(
        label_model, featurizer, _fit_logistic(examples, len(featurizer.voters.terms))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, preserving all columns and duplicate rows."""
    return docs.filter(model.score() < threshold)


def _extract_votes_and_labels(
    voters: VoterEnsemble, table: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    return voters.unpack(table["votes"].to_numpy()), table["toxic"].to_numpy()


def _draw_stratified_sample(votes_df: DataFrame, sample_size: int) -> pa.Table:
    """Sample flagged and unflagged texts separately, weighting each by its stratum's inverse sampling rate."""
    is_flagged = F.expr("votes <> 0 OR toxic <=> 1")
    max_per_stratum = sample_size // 2
    hash_fraction = (F.shiftrightunsigned("text_hash", 11) / (1 << 53)).alias("lot")
    stratum_sizes = dict(votes_df.groupBy(is_flagged).count().collect())
    strata = []
    for stratum in (True, False):
        stratum_size = stratum_sizes.get(stratum, 0)
        sample = (
            votes_df.filter(
                (is_flagged == stratum)
                & (hash_fraction * stratum_size < 2 * max_per_stratum)
            )
            .orderBy(hash_fraction)
            .limit(max_per_stratum)
            .toArrow()
        )
        strata.append(
            sample.append_column(
                "weight",
                pa.array(np.full(len(sample), stratum_size / max(1, len(sample)))),
            )
        )
    return pa.concat_tables(strata)


def _to_coo_arrays(features: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, values = (column.to_numpy() for column in features.flatten().flatten())
    return np.repeat(np.arange(len(features)), get_lengths(features)), indices, values


def _fit_logistic(examples: pa.Table, num_terms: int) -> np.ndarray:
    """Fit logistic regression with Rprop, minimising weighted cross-entropy on soft labels plus an L2 penalty."""
    rows, indices, values = _to_coo_arrays(examples["features"].combine_chunks())
    soft_labels = examples["toxic"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    penalty = np.repeat(
        [SHARED_PENALTY, TERM_PENALTY], [NUM_SHARED_FEATURES, num_terms]
    )
    prior = np.zeros(len(penalty))
    prior[0] = PRIOR_LOG_ODDS
    weights = prior.copy()
    step_sizes = np.full(len(prior), 0.1)
    prev_grad_sign = np.zeros(len(prior))
    for _ in range(TRAINING_STEPS):
        errors = sample_weights * (
            sigmoid(np.bincount(rows, weights[indices] * values)) - soft_labels
        )
        grad_sign = np.sign(
            np.bincount(indices, errors[rows] * values, len(prior))
            + penalty * (weights - prior)
        )
        sign_product = grad_sign * prev_grad_sign
        step_sizes = np.minimum(
            1.0,
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
        )
        prev_grad_sign = np.where(sign_product < 0, 0.0, grad_sign)
        weights -= prev_grad_sign * step_sizes
    return weights
