"""Train a toxicity classifier with weak supervision and use it to score documents.

Known labels, if any, are used to mine lexicons for the corpus's own languages. All labeling
functions are then applied to every document, the label model turns their votes into probabilistic
labels, and a logistic regression is fitted to those labels. A score depends only on the text.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from roadflow.functions.columns import unique_column_name
from roadflow.llm.batches import limit_batch_bytes
from roadflow.llm.columns import to_valid_utf8
from roadflow.llm.storage import ScratchTable
from roadflow.llm.toxicity.copies import with_labels_and_duplicate_counts
from roadflow.llm.toxicity.label_model import (
    UNLABELLED,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from roadflow.llm.toxicity.terms import (
    select_decisive_terms,
    rounded_sum,
    select_top_terms,
    find_candidate_terms,
)
from roadflow.llm.toxicity.voters import LEXICONS, PATTERNS, FeatureBatch, Panel
from roadflow.operators.joins import broadcast_if_small

TOXICITY_THRESHOLD = 0.7

# Each combination of votes is one input row for the label model, so this bounds its memory use.
MAX_LABELING_FUNCTIONS = 24
_L2_PENALTY = 0.05
_NUM_ITERATIONS = 1500


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the features from ``panel``, and the label model used to train it."""

    panel: Panel
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            self.intercept + _sparse_dot(self.panel.examine(texts), self.weights)
        )

    def voter_accuracies(self) -> dict[str, float]:
        """Return each labeling function's estimated accuracy when it does not abstain."""
        return dict(zip(self.panel.voters, self.label_model.accuracies.tolist()))


def _sparse_dot(feature_batch: FeatureBatch, weights: np.ndarray) -> np.ndarray:
    products = feature_batch.values * weights[feature_batch.features]
    return np.bincount(
        feature_batch.texts, products, minlength=len(feature_batch.votes)
    )


def _fit_logistic(
    feature_batch: FeatureBatch, targets: np.ndarray, n_features: int
) -> tuple:
    """Fit a logistic regression and return its weights and intercept.

    Uses Nesterov accelerated gradient descent, preconditioned by a per-parameter curvature bound.
    """

    def transpose_dot(per_text: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            feature_batch.features,
            feature_batch.values * per_text[feature_batch.texts],
            n_features,
        )
        return np.append(sums, per_text.sum())

    curvature = (
        transpose_dot(1 + _sparse_dot(feature_batch, np.ones(n_features))) / 4
        + _L2_PENALTY
    )
    params = lookahead = np.zeros(n_features + 1)
    for step in range(_NUM_ITERATIONS):
        errors = (
            sigmoid(lookahead[-1] + _sparse_dot(feature_batch, lookahead)) - targets
        )
        prev_params = params
        params = (
            lookahead - (transpose_dot(errors) + _L2_PENALTY * lookahead) / curvature
        )
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params[:-1], float(params[-1])


def _extract_votes_and_features(texts_df: DataFrame, panel: Panel) -> DataFrame:
    """Compute each row's votes, packed into a bitmask, and its sparse features."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_batch = panel.examine(batch["text"])
            offsets = np.searchsorted(feature_batch.texts, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "copies": batch["copies"],
                    "toxic": batch["toxic"].fill_null(UNLABELLED),
                    "votes": feature_batch.votes @ (1 << np.arange(len(panel.voters))),
                    "features": pa.ListArray.from_arrays(
                        offsets, feature_batch.features
                    ),
                    "values": pa.ListArray.from_arrays(offsets, feature_batch.values),
                }
            )

    # The rows with the lowest keys are sampled, so scaling by group size makes a duplicate group
    # contribute about as many rows as a single text.
    sampling_key = pmod(xxhash64("doc_id", "text"), lit(2**53)) / 2**53 * col("copies")
    return texts_df.withColumn("draw", sampling_key).mapInArrow(
        featurize,
        "draw double, copies long, toxic int, votes long, "
        "features array<long>, values array<double>",
    )


def _unpack_vote_matrix(bitmasks: pa.ChunkedArray, panel: Panel) -> np.ndarray:
    return (bitmasks.to_numpy()[:, None] >> np.arange(len(panel.voters)) & 1).astype(
        bool
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_terms: int = 2000,
    max_training_rows: int = 50_000,
) -> ToxicityModel:
    """Train a model on ``docs`` and optional ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    Terms are counted over all labelled rows. The highest-confidence term of each toxic text is
    added to the mined lexicons and used as a feature, with no limit on their number; the
    ``max_terms`` most toxic terms are also used as features. The label model is fitted on the
    votes of all rows. In both aggregations, a group of exact or near duplicates has the weight of
    one text. Only the final classifier is fitted on a sample, of at most ``max_training_rows``
    rows selected by hash. Rows with a null label or id are treated as unlabelled, and conflicting
    labels resolve to toxic. If the input is empty, the model scores every text 0.5.
    """
    limit_batch_bytes(docs.sparkSession)
    if len(Panel.of(lexicons, patterns).voters) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"There is room for {MAX_LABELING_FUNCTIONS} voters, the built-in ones included."
        )
    texts_df = docs.select("doc_id", to_valid_utf8().alias("text"))
    if labels is None:
        labels = texts_df.limit(0).withColumn("toxic", lit(0))
    doc_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = broadcast_if_small(
        doc_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    )

    texts_df = with_labels_and_duplicate_counts(texts_df, doc_labels)
    labelled_df = texts_df.filter(col("toxic").isNotNull())
    with ScratchTable(find_candidate_terms(labelled_df), "suspects") as candidates_df:
        mined_terms = select_decisive_terms(labelled_df, candidates_df)
        top_terms = select_top_terms(candidates_df, max_terms)
    panel = Panel.of(lexicons, patterns, mined_terms, top_terms)

    with ScratchTable(
        _extract_votes_and_features(texts_df, panel), "votes"
    ) as features_df:
        weighted_count = rounded_sum(1 / col("copies")).alias("count")
        vote_counts = (
            features_df.groupBy("votes", "toxic").agg(weighted_count).toArrow()
        )
        vote_counts = vote_counts.sort_by(
            [("votes", "ascending"), ("toxic", "ascending")]
        )
        counts = vote_counts["count"].to_numpy()
        sampled_df = features_df.filter(
            col("draw") < max_training_rows / max(int(counts.sum()), 1)
        )
        sample = (
            sampled_df.orderBy("draw")
            .limit(max_training_rows)
            .toArrow()
            .sort_by("draw")
        )

    votes = _unpack_vote_matrix(vote_counts["votes"], panel)
    label_model = fit_label_model(
        votes, counts, vote_counts["toxic"].to_numpy(), panel.votes_toxic
    )
    feature_batch = FeatureBatch(
        _unpack_vote_matrix(sample["votes"], panel),
        pc.list_parent_indices(sample["features"]).to_numpy(),
        *(pc.list_flatten(sample[name]).to_numpy() for name in ("features", "values")),
    )
    fitted_params = _fit_logistic(
        feature_batch, label_model.posterior(feature_batch.votes), panel.n_features
    )
    return ToxicityModel(panel, label_model, *fitted_params)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the probability that the text as a whole is toxic.

    A null or empty text gets the same score as any text with no matching terms or patterns. Rows
    are scored independently, so ids may be null or duplicated and no shuffle is needed.
    """
    limit_batch_bytes(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return docs.withColumn(output_col, score(to_valid_utf8()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )
