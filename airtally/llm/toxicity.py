"""Toxicity scoring with a bag-of-subwords classifier.

A text is represented by the mean embedding of its words' character n-grams, which a linear softmax
layer maps to a probability. The embeddings and output layer are trained jointly. Misspelt or
inflected insults share most of their n-grams, and thus embeddings, with the forms seen in training.

The vocabulary contains only n-grams that are far more frequent in texts labelled toxic.
Out-of-vocabulary n-grams are ignored so that long benign passages do not dilute an insult.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, log, make_valid_utf8, when

from airtally.llm.arrays import row_indices, count_row_items
from airtally.llm.texts import (
    LETTER,
    NUMBER,
    character_classes,
    code_points,
    separated_bytes,
    text_chunk_slices,
)
from airtally.llm.training import (
    Adagrad,
    Bags,
    SampleLimits,
    collect_bags,
    labelled_sample,
    minibatches,
)

_MAX_NGRAM_LENGTH = 6
_BUCKET_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Padding tokens (feature 0) added to every text so that one or two spurious n-grams can't dominate.
_BLANKS = 8
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes the character n-grams (lengths 3 to 6) of lowercased words into buckets.

    A word is a run of letters and numbers. Its start and end markers each count as a character.
    """

    in_word: np.ndarray

    def buckets(
        self, texts: pa.Array, bucket_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return row, bucket and count arrays for the n-grams selected by ``bucket_mask``."""
        data, offsets = separated_bytes(pc.utf8_lower(texts))
        points, char_offsets = code_points(data)
        rows = row_indices(np.diff(np.searchsorted(char_offsets, offsets)))
        points = np.pad(points * self.in_word.take(points), (1, _MAX_NGRAM_LENGTH))
        num_chars, matches = len(rows), []
        hashes = (points[:num_chars] + np.uint64(1)) * _HASH_MULTIPLIER
        hashes = (hashes + points[1 : num_chars + 1]) * _HASH_MULTIPLIER
        within_word = np.ones(num_chars, bool)
        for last in range(2, _MAX_NGRAM_LENGTH):
            within_word &= points[last - 1 : last - 1 + num_chars] != 0
            hashes += points[last : last + num_chars]
            hashes *= _HASH_MULTIPLIER
            buckets = (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
            selected = np.flatnonzero(within_word & bucket_mask.take(buckets))
            matches.append([rows[selected], buckets[selected]])
        return count_row_items(*np.concatenate(matches, axis=1))

    def bags(self, texts: pa.Array, vocabulary: np.ndarray) -> Bags:
        """Return term frequencies for padding (feature 0) and the sorted ``vocabulary`` (from 1)."""
        in_vocabulary = np.zeros(2**_BUCKET_BITS, bool)
        in_vocabulary[vocabulary] = True
        rows, buckets, counts = self.buckets(texts, in_vocabulary)
        totals = np.bincount(rows, counts, len(texts)) + _BLANKS
        return Bags.of(
            (np.arange(len(texts)), np.zeros(len(texts)), _BLANKS / totals),
            (rows, 1 + np.searchsorted(vocabulary, buckets), counts / totals[rows]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier's vocabulary, embeddings (including one for padding) and softmax weights."""

    subwords: SubwordHasher
    vocabulary: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole ``text`` is toxic, treating null as empty."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = (texts[chunk_slice] for chunk_slice in text_chunk_slices(texts))
            chunk_bags = (
                self.subwords.bags(chunk, self.vocabulary) for chunk in chunks
            )
            return pa.array(
                np.concatenate([self.forward(bags)[0][:, 1] for bags in chunk_bags])
            )

        return toxicity(make_valid_utf8(text))

    def forward(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probabilities for labels 0 and 1, and its mean embedding."""
        means = bags.row_sums(bags.weighted(self.embeddings))
        logits = (means[:, :, None] * self.output).sum(axis=1, dtype=np.float64)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True), means


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    lift: float = 6.0,
    evidence: float = 10.0,
    dimensions: int = 16,
    steps: int = 1500,
    seed: int = 0,
) -> ToxicityModel:
    """Train the model on a ``labelled_sample`` with log loss. Without labels, it predicts 0.5.

    An n-gram enters the vocabulary if it is at least ``lift`` times as frequent in toxic texts as
    in other texts, with a likelihood-ratio statistic of at least ``evidence``. A statistic of 10
    corresponds to a p-value of about 0.001.
    """
    inputs = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    sample = labelled_sample(inputs, labels, limits)
    hasher = SubwordHasher(np.isin(character_classes(), (LETTER, NUMBER)))
    vocabulary = _select_vocabulary(sample, hasher, lift, evidence)
    bags, targets = collect_bags(
        sample, lambda batch: hasher.bags(batch["text"], vocabulary)
    )
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 + len(vocabulary), dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    model = ToxicityModel(hasher, vocabulary, embeddings, output)
    embedding_optimiser = Adagrad(embeddings, _LEARNING_RATE)
    output_optimiser = Adagrad(output, _LEARNING_RATE)
    for batch, y_true in minibatches(bags, targets, steps, rng):
        probabilities, means = model.forward(batch)
        errors = (probabilities - np.column_stack([1 - y_true, y_true])).astype(
            np.float32
        )
        embedding_optimiser.step(
            batch.features, (errors @ output.T)[batch.rows] * batch.values[:, None]
        )
        output_optimiser.step(np.arange(dimensions), means.T @ errors)
    return model


def _select_vocabulary(
    sample: DataFrame, hasher: SubwordHasher, lift: float, evidence: float
) -> np.ndarray:
    """Return the sorted buckets that are significantly more frequent in toxic texts."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_buckets = np.ones(2**_BUCKET_BITS, bool)
        doc_counts, toxic_counts = np.zeros((2, len(all_buckets)))
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"]):
                rows, buckets, _ = hasher.buckets(batch["text"][chunk], all_buckets)
                np.add.at(doc_counts, buckets, 1.0)
                np.add.at(toxic_counts, buckets, batch["label"][chunk].to_numpy()[rows])
        seen = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"bucket": seen, "texts": doc_counts[seen], "toxic": toxic_counts[seen]}
        )

    total_docs, total_toxic = sample.agg(
        F.count("*"), coalesce(F.sum("label"), lit(0))
    ).first()
    doc_count = F.sum("texts")
    toxic_count = F.sum("toxic")
    gain = (
        _log_likelihood(toxic_count, doc_count)
        + _log_likelihood(total_toxic - toxic_count, total_docs - doc_count)
        - _log_likelihood(lit(total_toxic), lit(total_docs))
    )
    meets_lift = (
        toxic_count * (total_docs - total_toxic)
        >= lift * (doc_count - toxic_count) * total_toxic
    )
    significant_buckets = (
        sample.mapInArrow(count_buckets, "bucket long, texts double, toxic double")
        .groupBy("bucket")
        .agg(((2 * gain >= evidence) & meets_lift).alias("telling"))
        .filter("telling")
    )
    return np.sort(significant_buckets.toArrow()["bucket"].to_numpy())


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the observed rate."""
    terms = (
        when(count > 0, count * log(count / trials))
        for count in (successes, trials - successes)
    )
    return sum(term.otherwise(0) for term in terms)
