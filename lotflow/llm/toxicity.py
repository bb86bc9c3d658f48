"""Score toxicity with a k-nearest-neighbour (kNN) classifier over labelled examples.

A block-max index retrieves each document's exact nearest neighbours by TF-IDF cosine similarity
over all of its terms. Their votes are distance-weighted (Dudani, 1976) and calibrated into a
probability by Platt scaling, fitted on the examples' leave-one-out votes.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    exp,
    get,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lotflow.llm.corpus import broadcast_if_small, documents
from lotflow.llm.jaccard import cluster_by_jaccard
from lotflow.llm.neighbours import ExampleSearch
from lotflow.sources.scratch import materialize_result

_EVIDENCE_SCHEMA = "array<struct<doc_id: long, toxic: int, similarity: double>>"
# Pseudo-count equal to one identical non-toxic example, so distant neighbours have little effect.
_VOTE_SMOOTHING = 1.0
# A single example may use at most 1 / _MIN_EXAMPLES of the sample's byte budget.
_MIN_EXAMPLES = 64


@dataclass(frozen=True)
class NeighbourSettings:
    """The number of neighbours and the size limits for the sample of labelled examples.

    Sampling takes one document per duplicate cluster, ordered by ID hash, until it reaches
    `max_examples` or `max_example_bytes` of text. The index is about twice that size.
    """

    neighbours: int = 15
    max_examples: int = 20_000
    max_example_bytes: int = 32 << 20

    def __post_init__(self):
        if min(self.neighbours, self.max_examples, self.max_example_bytes) < 1:
            raise ValueError(
                "The numbers of neighbours, examples and bytes must be positive"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted kNN model: the example index, neighbour count and calibration coefficients."""

    examples: ExampleSearch
    neighbours: int
    intercept: float
    slope: float

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score documents, with the same output columns and semantics as `fit_and_score`."""
        return self.judge(self.examples.nearest(documents(docs_df), self.neighbours))

    def judge(self, neighbours_df: DataFrame) -> DataFrame:
        """Score documents from the precomputed neighbours in their `nearest` column."""
        score = 1 / (1 + exp(-(self.intercept + self.slope * col("vote"))))
        votes_df = _with_knn_vote(neighbours_df, col("nearest"), self.neighbours)
        return votes_df.select("doc_id", score.alias("score"), "vote", "evidence")


def fit_and_score(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model on `labels_df` (`doc_id`, `toxic` 0 or 1) and score `docs_df` by text alone.

    Document frequencies are computed over all of `docs_df`. The result has one row per document
    with `score` (the probability of being toxic), the uncalibrated `vote`, and `evidence` (the
    neighbours that voted, nearest first, with ties broken by ID).

    Text that shares no term with any example, including null or empty text, gets the lowest score.
    Text is never truncated for scoring, but a document larger than 1/64 of the sample's byte budget
    is not used as an example. With no examples, all scores are close to 0. Null labels and labels
    with no matching document are ignored; conflicting labels for the same text resolve to toxic.
    Rows with a null ID are dropped, rows are deduplicated by ID, other columns are ignored, and
    empty input produces empty output.

    Labelled texts that differ only in whitespace, or are near-duplicates according to
    `cluster_by_jaccard`, are deduplicated into one example. It takes the cluster's majority label
    (toxic on a tie) and is the document with the smallest ID that has that label.
    """
    corpus_df = documents(docs_df)
    k = settings.neighbours
    sample_df = materialize_result(
        docs_df.sparkSession, lambda: _sample_examples(corpus_df, labels_df, settings)
    )
    example_index = ExampleSearch.build(corpus_df, sample_df)
    # Fetch one extra neighbour so that each example can be excluded from its own vote.
    neighbours_df = example_index.nearest(corpus_df, k + 1)

    other_neighbours = F.filter(
        "nearest", lambda example: example["doc_id"] != col("doc_id")
    )
    labelled_df = neighbours_df.join(
        broadcast_if_small(sample_df.drop("text")), "doc_id"
    )
    calibration_data = (
        _with_knn_vote(labelled_df, other_neighbours, k)
        .select("vote", "label")
        .toArrow()
        .sort_by("vote")
    )
    model = ToxicityModel(
        example_index, k, *fit_logistic(*map(np.array, calibration_data.columns))
    )
    return model, model.judge(neighbours_df)


def fit_logistic(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope by Platt scaling. Label smoothing keeps both finite."""
    n_positive = int(labels.sum())
    n_negative = int((1 - labels).sum())
    if not n_positive:
        return -20.0, 0.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([np.ones(len(votes)), votes])
    weights = np.zeros(2)
    for _ in range(50):
        fitted = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * (fitted * (1 - fitted))) @ design + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (targets - fitted))
    if weights[1] < 0:
        return float(np.log(targets.mean() / (1 - targets.mean()))), 0.0
    return float(weights[0]), float(weights[1])


def _with_knn_vote(neighbours_df: DataFrame, nearest: Column, k: int) -> DataFrame:
    """Add the top `k` of `nearest` as `evidence`, and their weighted toxic fraction as `vote`.

    A neighbour's weight is its cosine similarity cubed, times a factor that decays linearly from 1
    at the nearest neighbour to 0 at the `k`-th. Tied neighbours get equal weights.
    """
    similarities = col("evidence.similarity")
    similarity_floor = zeroifnull(get(similarities, k - 1)) - 1e-6

    def compute_weight(similarity: Column) -> Column:
        return (
            similarity**3
            * (similarity - col("floor"))
            / (get(similarities, 0) - col("floor"))
        )

    def array_sum(values: Column | str) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    toxic_weights = zip_with(
        "weights", "evidence.toxic", lambda weight, label: weight * label
    )
    return (
        neighbours_df.withColumn(
            "evidence", F.slice(nearest, 1, k).cast(_EVIDENCE_SCHEMA)
        )
        .withColumn("floor", similarity_floor)
        .withColumn("weights", transform(similarities, compute_weight))
        .withColumn(
            "vote", array_sum(toxic_weights) / (array_sum("weights") + _VOTE_SMOOTHING)
        )
    )


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, settings: NeighbourSettings
) -> DataFrame:
    """Sample labelled examples, deduplicating first so duplicates don't count toward the limits."""
    label = (col("toxic").cast("double") > 0).cast("int")
    normalized_df = labels_df.select(
        col("doc_id").cast("long").alias("doc_id"), label.alias("label")
    )
    size = F.min(octet_length("text")).alias("size")
    max_bytes = settings.max_example_bytes
    distinct_df = broadcast_if_small(
        docs_df.join(broadcast_if_small(normalized_df.dropna().distinct()), "doc_id")
        .groupBy(sha2("text", 256))
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"), size)
        .filter(col("size") <= max_bytes // _MIN_EXAMPLES)
        .select("doc_id", "label", "size")
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    candidates_df = (
        _deduplicate_labelled_docs(docs_df, distinct_df)
        .orderBy(sort_keys)
        .limit(settings.max_examples)
    )
    cumulative_df = candidates_df.withColumn(
        "so_far", F.sum("size").over(Window.orderBy(sort_keys))
    )
    sampled_df = cumulative_df.filter(col("so_far") <= max_bytes).select(
        "doc_id", "label"
    )
    return docs_df.join(broadcast_if_small(sampled_df), "doc_id")


def _deduplicate_labelled_docs(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Keep the smallest `doc_id` with the majority `label` in each near-duplicate cluster."""
    clusters_df = cluster_by_jaccard(docs_df.join(labels_df, "doc_id", "left_semi"))
    # Blank texts never cluster, but differ only in whitespace, so group them under a null key.
    cluster_id = when(col("n_shingles") > 0, col("component_id"))
    return (
        clusters_df.join(labels_df, "doc_id")
        .groupBy(cluster_id.alias("group"), "label")
        .agg(count("*").alias("texts"), F.min(struct("doc_id", "size")).alias("first"))
        .groupBy("group")
        .agg(F.max(struct("texts", "label", "first")).alias("prevailing"))
        .select("prevailing.first.*", "prevailing.label")
    )
