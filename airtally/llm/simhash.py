"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated first, so any number of exact copies reduces to one row. If the bits
are split into ``radius + 1`` bands, two fingerprints within the Hamming radius match on at least
one band. They therefore share that band's bucket, where ``bit_slices`` compares them. Oversized
buckets are split recursively on the remaining bits, which bounds bucket size without losing any
matching pair.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    to_json,
)

from airtally.llm.arrays import list_sizes, chunk_slices
from airtally.llm.bit_slices import BITS, unpack_bits, find_close_pairs
from airtally.llm.components import connected_components, min_reachable_nodes
from airtally.llm.frames import document_key, salted_join, settle, unpack_row, pack_row

HASH_SEED = 42
_SHINGLES_PER_CHUNK = 2**15
_FINGERPRINTS_PER_CHUNK = 2**13


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_rows: int = 8192
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. The component
    id is the smallest document id in the component, and is null only if all of its ids are null.
    Texts without words have fingerprint zero, so they share a component. ``bucket_rows`` limits
    memory use per task and does not affect the result.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprinted, radius, bucket_rows)
    return salted_join(
        fingerprinted, clusters, ["fingerprint"], spread_by="doc"
    ).select(
        col("doc.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_rows: int = 8192
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, deduplicating it if it is repeated."""
    clusters = _cluster_fingerprints(
        _fingerprint_documents(docs, shingle_words), radius, bucket_rows
    )
    representatives = clusters.select(col("first").alias("doc")).distinct()
    dedup_window = Window.partitionBy("doc").orderBy(
        to_json(col("row").dropFields("text"))
    )
    deduplicated = (
        docs.select(pack_row(), document_key().alias("doc"))
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
    )
    return unpack_row(deduplicated.join(representatives, "doc", "left_semi"))


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than one shingle is treated as a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        hashes = (
            _simhash(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.binary())
        )
        return pa.array(np.fromiter(hashes, np.int64, len(texts)))

    return simhash(text)


def link_close_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return edges (``high``, ``low``) connecting all distinct fingerprints within ``radius`` bits.

    Each bucket emits a spanning forest of its matching pairs, so it has fewer edges than members.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = list_sizes(batch["members"])
            for chunk in chunk_slices(sizes, _FINGERPRINTS_PER_CHUNK):
                members = batch["members"][chunk].flatten().to_numpy()
                pairs = find_close_pairs(members.view(np.uint64), sizes[chunk], radius)
                roots = members[min_reachable_nodes(len(members), *pairs)]
                non_root = roots != members
                yield pa.record_batch(
                    {"high": members[non_root], "low": roots[non_root]}
                )

    return (
        reduce(DataFrame.union, _bucket_fingerprints(fingerprints, radius, bucket_rows))
        .groupBy("mask", "key")
        .agg(sort_array(collect_set("fingerprint")).alias("members"))
        .filter(size("members") > 1)
        .select("members")
        .mapInArrow(build_edges, "high long, low long")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_CHUNK]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").view(np.int64)[
        0
    ]


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    signature = fingerprint("text", shingle_words)
    return settle(
        docs.select(document_key().alias("doc"), signature.alias("fingerprint"))
    )


def _cluster_fingerprints(
    fingerprinted: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the smallest document key in its cluster (``first``)."""
    distinct = settle(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc").alias("doc"))
    )
    edges = link_close_fingerprints(distinct.select("fingerprint"), radius, bucket_rows)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    representatives = (
        distinct.join(roots, "fingerprint")
        .groupBy("root")
        .agg(F.min("doc").alias("first"))
    )
    clustered = salted_join(roots, representatives, ["root"], spread_by="fingerprint")
    return distinct.join(clustered, "fingerprint", "left").select(
        "fingerprint", coalesce("first", "doc").alias("first")
    )


def _bucket_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> Iterator[DataFrame]:
    """Assign fingerprints to buckets, yielding one DataFrame per round of splitting.

    All members of a bucket satisfy ``fingerprint & mask == key``.
    """
    if not 0 <= radius < BITS or bucket_rows < 2**radius:
        raise ValueError(
            "the radius must be 0 to 63 bits, and a bucket hold 2 ** radius rows"
        )
    entries, masks = fingerprints.withColumn("mask", lit(0)), [0]
    while masks:
        child_masks = create_map(
            *(lit(x) for mask in masks for x in (mask, _split_mask(mask, radius)))
        )
        entries = entries.select(
            "fingerprint", explode(child_masks[col("mask")]).alias("mask")
        )
        entries = entries.select(
            "mask", expr("fingerprint & mask").alias("key"), "fingerprint"
        )
        sizes = entries.groupBy("mask", "key").count()
        oversized = settle(sizes.filter(col("count") > bucket_rows))
        masks = oversized.agg(collect_set("mask")).first()[0]
        if masks:
            yield entries.join(oversized, ["mask", "key"], "left_anti")
            entries = settle(entries.join(oversized, ["mask", "key"], "left_semi"))
    yield entries


def _split_mask(mask: int, radius: int) -> list[int]:
    """Return ``radius + 1`` signed masks, each extending ``mask`` by one band of its unset bits."""
    unset_bits = [
        2**bit if bit < BITS - 1 else -(2**bit)
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]
