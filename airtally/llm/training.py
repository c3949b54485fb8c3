"""Shared classifier training utilities: labelled sampling, sparse feature bags and the optimiser.

Features are extracted from a bounded sample on the executors. Only the feature bags, not the raw
texts, are collected to the driver for training.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    isnotnull,
    lit,
    octet_length,
    xxhash64,
)

from airtally.llm.arrays import (
    to_list_array,
    offsets_from_sizes,
    change_mask,
    list_sizes,
    row_indices,
    ranges,
)
from airtally.llm.frames import settle
from airtally.llm.texts import text_chunk_slices

_MAX_ENTRY_VISITS = 2**24


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a classifier's training sample.

    Up to ``documents`` labelled ids are selected, in ascending hash order. If their total text size
    exceeds ``text_bytes``, the longest texts are dropped until the rest fit.
    """

    documents: int = 20_000
    text_bytes: int = 2**27


class Bags(NamedTuple):
    """A sparse feature matrix in CSR format with one row per text. No row is empty."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, *entries: tuple[np.ndarray, np.ndarray, np.ndarray]) -> "Bags":
        """Build a matrix from COO-style (rows, features, values) tuples."""
        rows, features, values = map(np.concatenate, zip(*entries))
        order = np.argsort(rows, kind="stable")
        offsets = offsets_from_sizes(np.bincount(rows))
        return cls(
            offsets, features[order].astype(np.int32), values[order].astype(np.float32)
        )

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return row_indices(np.diff(self.bounds))

    def take(self, rows: np.ndarray) -> "Bags":
        """Select rows by index."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entries = ranges(self.bounds[rows], sizes)
        return Bags(
            offsets_from_sizes(sizes), self.features[entries], self.values[entries]
        )

    def weighted(self, table: np.ndarray) -> np.ndarray:
        """Look up each entry's feature row in ``table`` and scale it by the entry's value."""
        return table[self.features] * self.values[:, None]

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` within each row."""
        return np.add.reduceat(entry_values, self.bounds[:-1])


class Adagrad:
    """Sparse Adagrad optimiser that updates the rows of a parameter table in place."""

    def __init__(self, table: np.ndarray, learning_rate: float):
        self._table = table
        self._rate = learning_rate
        self._squares = np.ones_like(table)

    def step(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply ``gradients`` to ``rows``, summing the gradients of duplicate row indices."""
        order = np.argsort(rows, kind="stable")
        starts = np.flatnonzero(change_mask(rows[order]))
        rows = rows[order[starts]]
        gradients = np.add.reduceat(gradients[order], starts)
        self._squares[rows] += gradients**2
        self._table[rows] -= self._rate * gradients / np.sqrt(self._squares[rows])


def labelled_sample(
    inputs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a sample of documents with their ``label`` and all columns except ``doc_id``.

    ``labels`` has columns ``doc_id`` and ``label`` (0 or 1). Null labels are ignored. Identical
    inputs are deduplicated, and conflicting labels are averaged.
    """
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(isnotnull("label"))
        .join(inputs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limits.documents)
    )
    labelled = inputs.join(broadcast(sampled_labels), "doc_id")
    feature_columns = inputs.drop("doc_id").columns
    sample = settle(labelled.groupBy(feature_columns).agg(avg("label").alias("label")))
    size = coalesce(octet_length("text"), lit(0))
    size_counts = sorted(sample.groupBy(size).count().collect())
    cutoff = np.searchsorted(
        np.cumsum([length * count for length, count in size_counts]),
        limits.text_bytes,
        "right",
    )
    return (
        sample.filter(size < size_counts[cutoff][0])
        if cutoff < len(size_counts)
        else sample
    )


def collect_bags(
    sample: DataFrame, extract_features: Callable[[pa.RecordBatch], Bags]
) -> tuple[Bags, np.ndarray]:
    """Collect the feature bags and labels of a ``labelled_sample`` in deterministic order."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[chunk_slice] for chunk_slice in text_chunk_slices(batch["text"])
            ):
                bags = extract_features(chunk)
                lists = [
                    to_list_array(column, bags.bounds)
                    for column in (bags.features, bags.values)
                ]
                names = ["key", "label", "features", "values"]
                yield pa.record_batch([chunk["key"], chunk["label"], *lists], names)

    schema = "key long, label double, features array<int>, values array<float>"
    table = (
        sample.withColumn("key", xxhash64("*")).mapInArrow(featurise, schema).toArrow()
    )
    features, values = (table[name].combine_chunks() for name in ("features", "values"))
    flat_arrays = (column.flatten().to_numpy() for column in (features, values))
    order = np.argsort(table["key"].to_numpy())
    bags = Bags(offsets_from_sizes(list_sizes(features)), *flat_arrays)
    return bags.take(order), table["label"].to_numpy()[order]


def minibatches(
    bags: Bags, labels: np.ndarray, steps: int, rng: np.random.Generator, size: int = 64
) -> Iterator[tuple[Bags, np.ndarray]]:
    """Yield shuffled minibatches for enough full epochs (at least one) to reach ``steps`` batches.

    Samples with very long texts get fewer epochs to limit training time.
    """
    if len(labels):
        num_batches = math.ceil(len(labels) / size)
        for _ in range(
            math.ceil(min(steps / num_batches, _MAX_ENTRY_VISITS / len(bags.features)))
        ):
            for rows in np.array_split(rng.permutation(len(labels)), num_batches):
                yield bags.take(rows), labels[rows].astype(np.float32)
