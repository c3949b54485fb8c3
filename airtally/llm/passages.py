"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Reduce each text to its compact windows, keeping only those whose min-hash also occurs in another
   document.
2. Assign each remaining window a leader: the first document with its min-hash. Interval joins find
   the word ranges where enough windows share a leader. These ranges form the leader's family, a
   cluster of candidate duplicates.
3. Repeat step 2 with a combined signature for overlapping windows that have different leaders. This
   puts any two passages with enough matching min-hashes in a common family, regardless of leader.
   Exact duplicates always qualify, since all their min-hashes match.
4. Verify each family member against the words of all earlier members that could extend its removed
   spans. The leader is only the family's key and need not match any member.
5. Split large families into blocks and compare each pair of blocks in a task. Task size is then
   independent of family size, but the number of tasks grows quadratically.

Documents are keyed by ``doc`` (the id) and ``version`` (a hash of the text).
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.llm import collisions
from airtally.llm.alignment import MatchConfig, merge_spans
from airtally.llm.arrays import change_mask
from airtally.llm.families import ExcerptFamily
from airtally.llm.frames import salt_count, salted_join, settle, unpack_row, pack_row
from airtally.llm.texts import (
    separated_bytes,
    split_words,
    text_chunk_slices,
    find_word_boundaries,
)

_DOC_KEYS = ["doc", "version"]
_SOURCE_KEYS = ["source", "source_version"]
_NULL_ID_SENTINEL = 2**63 - 1
_WINDOWS_SCHEMA = "lot long, windows binary"
_COLLISIONS_SCHEMA = "doc long, version long, collisions binary"
_MEMBER_SCHEMA = "doc long, version long, source long, source_version long, first int"
_BLOCK_WORDS = 2**19
# Each bucket is processed in one batch, so use many even with few shuffle partitions.
_MIN_BUCKETS = 2**10
_GROUPED_BYTES = 2**24


def remove_repeated_passages(
    docs: DataFrame, likeness: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller id.

    Keeps every row and adds ``removed_words`` and ``passages``. Each removed passage has ``start``
    and ``end`` word offsets into the original text, and the ``source_id`` of an earlier document
    that contains it. Matching ignores ASCII case and whitespace differences.

    Texts with no duplicate passages, including null and empty ones, are unchanged. Fully duplicated
    texts become empty. Repeats within a single document are kept. Duplicate rows count as one
    document and get the same result. Different texts with the same id are separate documents.
    """
    keyed = docs.select(pack_row(), *_doc_key_columns())
    texts = docs.select(*_doc_key_columns(), "text")
    spans = _find_repeated_spans(texts, likeness)
    source_id = nullif(col("source"), lit(_NULL_ID_SENTINEL)).alias("source_id")
    spans_by_doc = spans.groupBy(*_DOC_KEYS).agg(
        sort_array(collect_list(struct("start", "end", source_id))).alias("spans")
    )
    joined = keyed.join(settle(spans_by_doc), _DOC_KEYS, "left")
    matched_text = when(isnotnull("spans"), col("row.text").cast("binary"))
    deduplicated = joined.select(
        "row", inline(array(_span_removal_column(matched_text, "spans")))
    )
    return unpack_row(
        deduplicated,
        text=coalesce(col("rest").cast("string"), "row.text"),
        removed_words=col("removed_words"),
        passages=col("passages"),
    )


def _doc_key_columns() -> list[Column]:
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), xxhash64("text").alias("version")]


def _find_repeated_spans(texts: DataFrame, likeness: MatchConfig) -> DataFrame:
    """Find word ranges (``start`` to ``end``) that also occur in the document ``source``."""
    members = settle(_find_family_members(texts, likeness))
    return _each_batch(
        _build_comparison_groups(members, texts),
        partial(_find_batch_matches, likeness=likeness),
        "doc long, version long, start int, end int, source long",
    )


def _find_family_members(texts: DataFrame, likeness: MatchConfig) -> DataFrame:
    """Find candidate word ranges (``first`` to ``end``) and their family leaders (``source``)."""

    def find_candidates(doc_collisions: DataFrame, min_matches: int) -> DataFrame:
        batch_fn = partial(
            collisions.candidates, likeness=likeness, agreeing=min_matches
        )
        return _each_batch(
            doc_collisions, batch_fn, f"{_MEMBER_SCHEMA}, end int"
        ).distinct()

    single = settle(
        _find_collisions(texts, partial(collisions.single_windows, likeness=likeness))
    )
    combined = _find_collisions(
        single, partial(collisions.combined_windows, likeness=likeness)
    )
    return find_candidates(single, collisions.minhash_set_size(likeness)).union(
        find_candidates(combined, 1)
    )


def _find_collisions(
    docs: DataFrame, build_windows: Callable[..., Iterator[dict]]
) -> DataFrame:
    """Find each document's windows that share a signature with another document, and their leaders.

    Rows are sorted first so that a retried task assigns the same ``lot`` ids and salts. A document
    that appears in several lots is returned once per lot, with identical ``collisions``.
    """
    num_buckets = max(salt_count(docs.sparkSession), _MIN_BUCKETS)
    numbered = docs.sortWithinPartitions(*_DOC_KEYS).withColumn(
        "number", monotonically_increasing_id()
    )
    bucketed = _each_batch(
        numbered,
        partial(build_windows, buckets=num_buckets),
        f"bucket int, {_WINDOWS_SCHEMA}",
    )
    shared = settle(
        _each_batch(
            bucketed, collisions.shared_windows, _WINDOWS_SCHEMA, grouped_by="bucket"
        )
    )
    return _each_batch(
        shared, collisions.by_document, _COLLISIONS_SCHEMA, grouped_by="lot"
    )


def _build_comparison_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Group ``members`` and their word hashes by family, or by block pair for large families."""
    families = (
        members.groupBy(*_SOURCE_KEYS)
        .agg(
            ceil(F.sum(col("end") - col("first")) / _BLOCK_WORDS).alias("blocks"),
            bool_or(xxhash64(*_DOC_KEYS) != xxhash64(*_SOURCE_KEYS)).alias("followed"),
        )
        .where("followed")
    )
    ranges_by_doc = (
        salted_join(members, families, _SOURCE_KEYS, spread_by="doc")
        .groupBy(*_DOC_KEYS)
        .agg(
            collect_list(struct(*_SOURCE_KEYS, "blocks", "first", "end")).alias(
                "ranges"
            )
        )
    )
    excerpts = _each_batch(
        texts.dropDuplicates(_DOC_KEYS).join(ranges_by_doc.hint("merge"), _DOC_KEYS),
        _excerpts,
        f"{_MEMBER_SCHEMA}, blocks long, words binary",
    )
    block = pmod(xxhash64(*_DOC_KEYS), "blocks")
    other_block = col("other")
    return (
        settle(excerpts)
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .where((block != other_block) | (col("blocks") == 1))
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
        .repartition(*_SOURCE_KEYS, "low", "high")
        .groupBy(*_SOURCE_KEYS, "low", "high")
        .agg(
            sort_array(collect_list(struct(*_DOC_KEYS, "first", "words"))).alias(
                "members"
            )
        )
    )


def _each_batch(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Iterator[dict]],
    schema: str,
    grouped_by: str | None = None,
) -> DataFrame:
    """Apply ``work``, which yields dicts of output columns, to each Arrow batch.

    Rows with the same ``grouped_by`` key are passed in the same batch.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, grouped_by) if grouped_by else batches:
            for columns in work(batch):
                yield pa.record_batch(columns).select(arrow_schema.names).cast(
                    arrow_schema
                )

    if grouped_by:
        rows = rows.repartition(grouped_by).sortWithinPartitions(grouped_by)
    return rows.mapInArrow(map_partition, schema)


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, splitting at a key change after about ``_GROUPED_BYTES``."""
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(change_mask(keys)).tolist(), len(keys)]
        ):
            if buffered_bytes >= _GROUPED_BYTES and keys[start] != last_key:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[start:end])
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            last_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _excerpts(batch: pa.RecordBatch) -> Iterator[dict]:
    """Extract the word hashes for each document's ``ranges``, merging overlaps within a family."""
    for chunk in (
        batch[chunk_slice] for chunk_slice in text_chunk_slices(batch["text"])
    ):
        words = split_words(*separated_bytes(chunk["text"]))
        rows = []
        hashes = np.split(words.hashes.astype(np.uint32), words.bounds[1:-1])
        columns = (chunk[name].to_pylist() for name in (*_DOC_KEYS, "ranges"))
        for doc_hashes, doc_id, version, ranges in zip(hashes, *columns):
            sorted_spans = sorted(tuple(span.values()) for span in ranges)
            for family, family_spans in groupby(
                sorted_spans, key=lambda span: span[:-2]
            ):
                for start, end in merge_spans([span[-2:] for span in family_spans]):
                    rows.append(
                        (
                            doc_id,
                            version,
                            *family,
                            start,
                            doc_hashes[start:end].tobytes(),
                        )
                    )
        if rows:
            yield dict(
                zip((*_DOC_KEYS, *_SOURCE_KEYS, "blocks", "first", "words"), zip(*rows))
            )


def _find_batch_matches(batch: pa.RecordBatch, likeness: MatchConfig) -> Iterator[dict]:
    rows = []
    for members in batch["members"]:
        doc_ids, versions, offsets, words = (
            field.to_pylist() for field in members.values.flatten()
        )
        family = ExcerptFamily(
            [np.frombuffer(buf, np.uint32) for buf in words], likeness
        )
        first_member_by_doc = {}
        for member, (doc_id, version, offset) in enumerate(
            zip(doc_ids, versions, offsets)
        ):
            if num_earlier := first_member_by_doc.setdefault((doc_id, version), member):
                for start, end, source in family.repeats(member, num_earlier):
                    rows.append(
                        (doc_id, version, offset + start, offset + end, doc_ids[source])
                    )
    if rows:
        yield dict(zip((*_DOC_KEYS, "start", "end", "source"), zip(*rows)))


def _span_removal_column(text: Column, spans: Column | str) -> Column:
    """Return a struct of the remaining text, the removed word count and the removed passages.

    The remaining text, ``rest``, is null if there are no spans.
    """

    @arrow_udf(
        "rest binary, removed_words long, "
        "passages array<struct<start int, end int, source_id long>>"
    )
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        merged = [
            merge_spans([tuple(s.values()) for s in doc_spans.as_py() or []])
            for doc_spans in span_lists
        ]
        remaining = [
            _remove_spans(text.as_py(), doc_spans) if doc_spans else None
            for text, doc_spans in zip(texts, merged)
        ]
        removed_words = [
            sum(end - start for start, end, _ in doc_spans) for doc_spans in merged
        ]
        columns = (
            pa.array(remaining, pa.binary()),
            pa.array(removed_words),
            pa.array(merged, span_lists.type),
        )
        return pa.StructArray.from_arrays(
            columns, ["rest", "removed_words", "passages"]
        )

    return remove_spans_udf(text, spans)


def _remove_spans(text: bytes, spans: list[tuple]) -> bytes:
    """Remove each span with its trailing whitespace, or leading whitespace if it ends the text."""
    word_starts = np.append(
        find_word_boundaries(np.frombuffer(text, np.uint8))[0], len(text)
    )
    offsets = [
        0,
        *word_starts[[word for span in spans for word in span[:2]]].tolist(),
        len(text),
    ]
    remaining = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return remaining.rstrip() if offsets[-2] == len(text) else remaining
