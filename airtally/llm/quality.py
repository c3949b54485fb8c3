"""Score text quality with a factorisation machine.

The features are structural statistics, hashed words and optional metadata. Each feature has a
weight and a short vector of latent factors, and each pairwise interaction is the inner product of
two factor vectors. The sum over all pairs is half of "the square of the sum minus the sum of the
squares", so scoring is linear in the number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    floor,
    lit,
    log2,
    octet_length,
    xxhash64,
)

from airtally.llm.arrays import list_sizes, row_indices, count_row_items
from airtally.llm.structure import NUM_STATISTICS, structure_statistics
from airtally.llm.texts import separated_bytes, split_words, text_chunk_slices
from airtally.llm.training import (
    Adagrad,
    Bags,
    SampleLimits,
    collect_bags,
    labelled_sample,
    minibatches,
)

_WORD_BUCKETS, _METADATA_BUCKETS = 2**16, 2**12
# Feature index layout: statistics, bias, metadata, words.
_BIAS_INDEX = NUM_STATISTICS
_METADATA_OFFSET = _BIAS_INDEX + 1
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
_MAX_Z_SCORE = 4
_MIN_SCALE = 0.02
_RATE, _PENALTY, _INITIAL_FACTOR = 0.1, 2e-3, 0.01


@dataclass(frozen=True)
class QualityModel:
    """Per-feature parameters (weight, then factors), and the mean and scale of each statistic."""

    parameters: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    def score(
        self, text: Column | str, metadata: Sequence[Column | str] = ()
    ) -> Column:
        """Predict the probability of label 1. ``metadata`` must match the training features.

        Null text is scored as an empty string, and null metadata is treated as its own category.
        """

        @arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            batches = (
                _build_feature_bags(texts[chunk], metadata_hashes[chunk])
                for chunk in text_chunk_slices(texts)
            )
            scores = [self.forward(self.standardised(bags))[0] for bags in batches]
            return pa.array(np.concatenate(scores), pa.float64())

        return predict_quality(text, _hash_metadata(metadata))

    def standardised(self, bags: Bags) -> Bags:
        """Return ``bags`` with the structural statistics converted to clipped z-scores."""
        values = bags.values.copy()
        indices = np.flatnonzero(bags.features < NUM_STATISTICS)
        z_scores = (
            values[indices] - self.means[bags.features[indices]]
        ) / self.spreads[bags.features[indices]]
        values[indices] = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
        return bags._replace(values=values)

    def forward(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted probability and the weighted sum of its factor vectors."""
        terms = bags.weighted(self.parameters)
        sums = bags.row_sums(terms)
        sum_of_squares = bags.row_sums(np.square(terms[:, 1:]).sum(axis=1))
        logits = sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
        return np.exp(-np.logaddexp(0, -logits.astype(np.float64))), sums[:, 1:]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    limits: SampleLimits = SampleLimits(),
    rank: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Fit the factorisation machine on a ``labelled_sample`` by minimising log loss.

    ``metadata`` lists categorical columns of ``docs``, such as the source. With no labelled
    documents, the model always predicts 0.5.
    """
    inputs = docs.select("doc_id", "text", _hash_metadata(metadata).alias("metadata"))
    sample = labelled_sample(inputs, labels, limits)
    bags, targets = collect_bags(
        sample, lambda batch: _build_feature_bags(batch["text"], batch["metadata"])
    )
    parameters = np.zeros((_WORD_OFFSET + _WORD_BUCKETS, 1 + rank), np.float32)
    if not len(targets):
        return QualityModel(
            parameters, np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS)
        )
    rng = np.random.default_rng(seed)
    parameters[:, 1:] = rng.normal(0, _INITIAL_FACTOR, (len(parameters), rank))
    statistics = bags.values[bags.features < NUM_STATISTICS].reshape(-1, NUM_STATISTICS)
    means = statistics.mean(axis=0)
    scales = statistics.std(axis=0) + _MIN_SCALE
    model = QualityModel(parameters, means, scales)
    optimiser = Adagrad(parameters, _RATE)
    for batch, batch_targets in minibatches(bags, targets, steps, rng):
        optimiser.step(
            batch.features,
            _compute_gradients(model, model.standardised(batch), batch_targets),
        )
    return model


def length_bucket(text: Column | str) -> Column:
    """Bucket the byte length on a log2 scale, giving a metadata feature available for any text."""
    return floor(log2(coalesce(octet_length(text), lit(0)) + 1))


def _compute_gradients(
    model: QualityModel, bags: Bags, targets: np.ndarray
) -> np.ndarray:
    """Compute the L2-regularised loss gradient for each entry's feature weight and factors."""
    probabilities, factor_sums = model.forward(bags)
    rows = bags.rows
    feature_params = model.parameters[bags.features]
    logit_grads = np.ones_like(feature_params)
    logit_grads[:, 1:] = (
        factor_sums[rows] - feature_params[:, 1:] * bags.values[:, None]
    )
    errors = (probabilities - targets).astype(np.float32)
    return (errors[rows] * bags.values)[
        :, None
    ] * logit_grads + _PENALTY * feature_params


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = (xxhash64(lit(index), column) for index, column in enumerate(metadata))
    return array(*hashes).cast("array<long>")


def _build_feature_bags(texts: pa.Array, metadata: pa.Array) -> Bags:
    """Build sparse features for each text, with the word features scaled to unit L2 norm."""
    data, bounds = separated_bytes(texts)
    words = split_words(data, bounds)
    doc_lengths = np.diff(words.bounds)
    rows, word_buckets, counts = count_row_items(
        row_indices(doc_lengths), words.hashes % _WORD_BUCKETS
    )
    dense = np.column_stack(
        [structure_statistics(data, bounds, words), np.ones(len(texts))]
    )
    metadata_buckets = metadata.flatten().to_numpy() % _METADATA_BUCKETS
    return Bags.of(
        (*np.indices(dense.shape).reshape(2, -1), dense.ravel()),
        (
            row_indices(list_sizes(metadata)),
            _METADATA_OFFSET + metadata_buckets,
            np.ones(len(metadata_buckets)),
        ),
        (rows, _WORD_OFFSET + word_buckets, np.sqrt(counts / doc_lengths[rows])),
    )
