"""Tests for compact windows and passage deduplication against brute-force references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import arrays, collisions, passages
from airtally.llm.alignment import MatchConfig, find_similar_spans
from airtally.llm.arrays import scramble, shingle_hashes
from airtally.llm.compact_windows import Intervals, compact_windows
from airtally.llm.families import ExcerptFamily
from airtally.llm.frames import settle
from airtally.llm.passages import remove_repeated_passages
from airtally.llm.texts import separated_bytes, split_words
from airtally.session import settings
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    prose,
    collect_sorted,
    with_clashing_columns,
    random_words,
)

RESULT_COLUMNS = ["removed_words", "passages"]


def run_passage_dedup(spark, texts):
    """Deduplicate passages in tokenized texts, using each text's index as its document ID."""
    docs = documents(spark, enumerate(map(" ".join, texts)))
    return sorted(remove_repeated_passages(docs).collect())


def reference_exact_duplicates(texts):
    """Yield, for each text, the word positions covered by a 50-gram seen in an earlier text."""
    seen = set()
    for text in texts:
        ngrams = [tuple(text[start : start + 50]) for start in range(len(text) - 49)]
        yield {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(50)
        }
        seen.update(ngrams)


def hash_words(text):
    return split_words(*separated_bytes(pa.array([" ".join(text)]))).hashes.astype(
        np.uint32
    )


def min_hashes(text):
    """Return the six MinHash values of each 50-word sliding window."""
    hashes = [scramble(shingle_hashes(hash_words(text), 5), seed) for seed in range(6)]
    return np.lib.stride_tricks.sliding_window_view(hashes, 46, axis=1).min(axis=2).T


def reference_near_duplicates(texts, agreeing=0):
    """Yield, for each text, the word positions that align with any single earlier text.

    Two texts are aligned only if some pair of their 50-word windows shares at least
    ``agreeing`` MinHash values.
    """
    encoded = [(hash_words(text), min_hashes(text)) for text in texts]
    for i, (hashes, signatures) in enumerate(encoded):
        yield {
            pos
            for source_hashes, source_signatures in encoded[:i]
            if (signatures[:, None] == source_signatures).sum(axis=2).max() >= agreeing
            for span in find_similar_spans(hashes, source_hashes, MatchConfig())
            for pos in range(*span)
        }


def make_passage_variants(seed, count):
    """Generate texts with variants of one passage, each a copy of another with one or two edits."""
    rng = random.Random(seed)
    variants = [random_words(("passage", seed), rng.choice([60, 80, 120]))]
    while len(variants) < count:
        variant = list(rng.choice(variants))
        for edit in range(rng.randint(1, 2)):
            pos = rng.randrange(len(variant))
            replacement = [f"edit{len(variants)}x{edit}"] * rng.choice([0, 1, 1, 2])
            variant[pos : pos + 1] = replacement
        variants.append(variant)
    rng.shuffle(variants)
    return [
        random_words((seed, n), 30) + words + random_words((n, seed, 0), 30)
        for n, words in enumerate(variants)
    ]


def make_near_duplicates(seed, count, lengths):
    """Generate copies of a text with six words replaced, drawing edit sizes from ``lengths``."""
    rng, copies = random.Random(seed), []
    for i in range(count):
        copies.append(random_words(("template", seed), 150))
        for pos in rng.sample(range(140), 6):
            copies[-1][pos : pos + 1] = [f"edit{i}x{pos}"] * rng.choice(lengths)
    return [random_words((seed, n), n % 7) + copy for n, copy in enumerate(copies)]


def find_cluster_duplicates(texts):
    """Return the duplicate word positions of each text, searching all texts as one cluster."""
    cluster = ExcerptFamily([hash_words(text) for text in texts], MatchConfig())
    return [
        {
            pos
            for start, end, _ in cluster.repeats(member, member)
            for pos in range(start, end)
        }
        for member in range(len(texts))
    ]


def bucket_windows(texts):
    """Return an Arrow table of the tokenized texts' windows, partitioned into 64 buckets."""
    ids = np.arange(len(texts))
    columns = {
        "doc": ids,
        "version": ids * 0,
        "number": ids,
        "text": list(map(" ".join, texts)),
    }
    batches = collisions.single_windows(pa.record_batch(columns), MatchConfig(), 64)
    return pa.Table.from_batches(map(pa.record_batch, batches))


def removed_positions(row):
    return {pos for start, end, _ in row.passages for pos in range(start, end)}


def replace_every_nth_word(text, n):
    return ["edit" if pos % n == n // 2 else word for pos, word in enumerate(text)]


@pytest.mark.parametrize("kinds", [1, 3, 10_000])
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(kinds):
    hashes = scramble(
        np.random.default_rng(8).integers(kinds, size=300).astype(np.uint64)
    )
    text_bounds = Intervals(np.array([0, 5, 170]), np.array([5, 166, 300]))
    positions = np.concatenate([np.arange(5), np.arange(165), np.arange(130)])
    left, centre, right = compact_windows(hashes, positions, text_bounds, width=12)
    assert len(centre) < 3 * 300 / 12
    for start, end in zip(*text_bounds):
        for a, b in ((a, b) for a in range(start, end) for b in range(a + 12, end + 1)):
            [window] = np.flatnonzero(
                (left <= a) & (a <= centre) & (centre < b) & (b <= right)
            )
            assert hashes[centre[window]] == hashes[a:b].min()


@pytest.mark.parametrize(
    "size, edits, matches", [(50, [25], True), (50, [15, 35], False), (49, [], False)]
)
def test_match_requires_50_words_and_80_percent_shingle_overlap(size, edits, matches):
    source = np.arange(1000, 1200, dtype=np.uint32)
    target = np.concatenate(
        [np.arange(30), source[70 : 70 + size], np.arange(30)]
    ).astype(np.uint32)
    target[[30 + pos for pos in edits]] = 7
    assert (
        list(find_similar_spans(target, source, MatchConfig()))
        == [(30, 30 + size)] * matches
    )


def test_removes_only_exact_and_near_duplicate_passages(spark):
    shared = random_words("shared", 200)
    inserts = [
        shared,
        [word.upper() for word in shared[20:70]],
        shared[20:69],
        replace_every_nth_word(shared, 48),
        shared[:45] + shared[46:90] + ["inserted"] + shared[90:135],
        replace_every_nth_word(shared, 12),
    ]
    texts = [
        random_words(n, 80) + insert + random_words(-n - 1, 80)
        for n, insert in enumerate(inserts)
    ]
    actual = run_passage_dedup(spark, texts)
    assert [row.removed_words for row in actual] == [0, 50, 0, 200, 135, 0]
    assert actual[3].passages == [(80, 280, 0)]
    assert actual[3].text == f"{prose(3, 80)} {prose(-4, 80)}"


def test_finds_duplicate_whose_shingles_first_occur_in_other_documents(spark):
    shared = random_words("shared", 60)
    fragments = [
        random_words(n, 30) + shared[n % 56 :][:5] + random_words(-n - 1, 30)
        for n in range(3 * 56)
    ]
    partial_copies = [
        shared[:45] + random_words("a", 50),
        random_words("b", 50) + shared[15:],
    ]
    actual = run_passage_dedup(spark, [*fragments, *partial_copies, shared, shared])
    assert [row.removed_words for row in actual] == [0] * (len(actual) - 1) + [60]
    assert actual[-1].text == ""


@pytest.mark.parametrize("every_shingle_is_common", [False, True])
def test_recall_is_high_at_minimum_length_and_similarity(
    spark, every_shingle_is_common
):
    originals = [random_words(("original", n), 50) for n in range(120)]
    # Repeat each shingle 11 times so that one with a small hash is an earlier window's MinHash.
    repeated_shingles = [
        [word for original in originals for word in original[start : start + 5] * 11]
        for start in range(46 * every_shingle_is_common)
    ]
    actual = run_passage_dedup(
        spark,
        [
            *repeated_shingles,
            *originals,
            *(replace_every_nth_word(original, 50) for original in originals),
        ],
    )
    assert sum(row.removed_words == 50 for row in actual[-120:]) >= 0.95 * 120


@pytest.mark.parametrize("looser", [1, 12])
def test_earlier_less_similar_variants_do_not_mask_near_duplicates(spark, looser):
    # The passages and their edits are synthetic.
    def apply_edits(text, positions, suffix):
        return [
            f"edit{suffix}" if pos in positions else word
            for pos, word in enumerate(text)
        ]

    originals = [random_words(("original", n), 60) for n in range(40)]
    variants = [
        apply_edits(text, (15, 45), n) for n in range(looser) for text in originals
    ]
    actual = run_passage_dedup(
        spark,
        [*variants, *originals, *(apply_edits(text, (30,), "") for text in originals)],
    )
    assert [row.passages for row in actual[-40:]] == [
        [(0, 60, len(variants) + n)] for n in range(40)
    ]


@pytest.mark.parametrize("seed", range(8))
def test_cluster_search_matches_pairwise_alignment(seed):
    texts = make_passage_variants(seed, 40)
    cluster = ExcerptFamily([hash_words(text) for text in texts], MatchConfig())
    for member, expected in enumerate(reference_near_duplicates(texts)):
        spans = cluster.repeats(member, member)
        assert {pos for start, end, _ in spans for pos in range(start, end)} == expected


@pytest.mark.parametrize("lengths", [[1], [0, 1, 1, 1, 1, 2], [0, 1, 4]])
def test_bulk_pruning_of_near_duplicates_preserves_all_matches(lengths):
    texts = make_near_duplicates(3, 150, lengths)
    assert find_cluster_duplicates(texts) == list(reference_near_duplicates(texts))


def test_source_lookups_scale_linearly_with_near_duplicate_count(monkeypatch):
    def counting_reaches(cluster, *args):
        lookup_counts[-1] += len(args[-1])
        return original_reaches(cluster, *args)

    lookup_counts = []
    original_reaches = ExcerptFamily._reaches
    monkeypatch.setattr(ExcerptFamily, "_reaches", counting_reaches)
    for count in (100, 400):
        lookup_counts.append(0)
        assert any(
            find_cluster_duplicates(
                [
                    random_words(("template", 4), 150),
                    *make_near_duplicates(4, count, [1]),
                ]
            )
        )
    assert 0 < lookup_counts[1] < 5 * lookup_counts[0]


def test_source_below_minimum_length_does_not_match_despite_full_shingle_overlap():
    passage = random_words("passage", 38) + ["la"] * 12
    assert find_cluster_duplicates([passage[:-1], passage]) == [set(), set()]


def test_pairwise_alignment_does_not_rehash_words(monkeypatch):
    def counting_scramble(values, seed=0):
        hash_counts.append(len(values))
        return scramble(values, seed)

    hash_counts = []
    excerpts = [hash_words(text) for text in make_passage_variants(5, 40)]
    monkeypatch.setattr(arrays, "scramble", counting_scramble)
    cluster = ExcerptFamily(excerpts, MatchConfig())
    assert [span for member in range(40) for span in cluster.repeats(member, member)]
    assert 0 < sum(hash_counts) <= sum(map(len, excerpts))


@pytest.mark.parametrize("in_blocks", [False, True])
def test_dedup_of_variant_clusters_is_consistent_with_pairwise_alignment(
    spark, monkeypatch, in_blocks
):
    if in_blocks:
        monkeypatch.setattr(passages, "_BLOCK_WORDS", 1000)
    clusters = [make_passage_variants(seed, 25) for seed in range(20)]
    actual = run_passage_dedup(
        spark, [text for cluster in clusters for text in cluster]
    )
    minhash_matches, all_matches = (
        [
            positions
            for cluster in clusters
            for positions in reference_near_duplicates(cluster, min_shared)
        ]
        for min_shared in (3, 0)
    )
    for row, required, allowed in zip(
        actual, minhash_matches, all_matches, strict=True
    ):
        assert required <= removed_positions(row) <= allowed
    assert sum(row.removed_words for row in actual) >= 0.99 * sum(map(len, all_matches))


def test_phrase_occurring_elsewhere_in_source_does_not_break_match():
    passage = random_words("passage", 60)
    target = replace_every_nth_word(passage, 60)
    source = (
        target[28:33]
        + random_words("a", 20)
        + passage[:20]
        + random_words("b", 20)
        + passage
    )
    assert list(
        find_similar_spans(hash_words(target), hash_words(source), MatchConfig())
    ) == [(0, 60)]


def test_removes_all_exact_duplicates_from_overlapping_fragments(spark):
    rng = random.Random(9)
    source_words = (
        random_words("stock", 900)
        + ["la"] * 120
        + ["tick", "tock"] * 60
        + random_words("line", 17) * 6
    )
    texts = []
    for doc_id in range(250):
        starts = [rng.randrange(len(source_words)) for _ in range(3)]
        fragments = [
            source_words[start : start + rng.randrange(20, 75)] for start in starts
        ]
        texts.append(
            [*fragments[0], *fragments[1], *random_words(doc_id, 60), *fragments[2]]
        )
    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual = sorted(remove_repeated_passages(docs).collect())
    for row, text, expected in zip(
        actual, texts, reference_exact_duplicates(texts), strict=True
    ):
        assert expected <= removed_positions(row) and {
            text[pos] for pos in removed_positions(row)
        } <= set(source_words)
        assert row.text.split() == [
            w for pos, w in enumerate(text) if pos not in removed_positions(row)
        ]
    assert sorted(remove_repeated_passages(docs.repartition(9)).collect()) == actual


def test_sample_corpus_dedup_removes_duplicates_and_keeps_unique_passages(
    spark, sample_dir
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    texts = [row.text.encode().lower().split() for row in sorted(docs.collect())]
    actual = sorted(remove_repeated_passages(docs).collect())
    expected = reference_exact_duplicates(texts)
    assert all(
        positions <= removed_positions(row)
        for row, positions in zip(actual, expected, strict=True)
    )
    seen = set()
    for row, text in zip(actual, texts):
        shingles = [tuple(text[start : start + 5]) for start in range(len(text) - 4)]
        for start, end, _ in row.passages:
            seen_mask = [shingle in seen for shingle in shingles[start : end - 4]]
            assert end - start >= 50 and np.mean(seen_mask) >= 0.8
        seen.update(shingles)


def test_heavily_duplicated_rows_are_compared_once(spark, monkeypatch):
    def counting_settle(df):
        materialized_df = settle(df)
        if {"source", "words"} & set(df.columns):
            row_counts.append(materialized_df.count())
        return materialized_df

    row_counts, shared = [], prose("shared", 60)
    monkeypatch.setattr(passages, "settle", counting_settle)
    rows = [(0, shared), (1, shared)] * 300 + [(n, prose(n, 60)) for n in range(2, 302)]
    actual = (
        remove_repeated_passages(documents(spark, rows))
        .groupBy("removed_words")
        .count()
    )
    assert collect_sorted(actual) == [(0, 600), (60, 300)] and max(row_counts) <= 2


def test_intermediate_row_count_does_not_grow_with_text_length(spark, monkeypatch):
    def counting_each_batch(*args, **kwargs):
        mapped_df = original_each_batch(*args, **kwargs)
        row_counts[-1] += mapped_df.count()
        return mapped_df

    row_counts = []
    original_each_batch = passages._each_batch
    monkeypatch.setattr(passages, "_each_batch", counting_each_batch)
    for size in (20_000, 80_000):
        row_counts.append(0)
        assert [
            row.removed_words
            for row in run_passage_dedup(spark, [random_words("long", size)] * 2)
        ] == [0, size]
    assert 0 < row_counts[1] < 1.1 * row_counts[0]


def test_small_arrow_batches_give_same_result_with_duplicate_rows_and_ids(spark):
    texts = [
        " ".join(text) for seed in range(3) for text in make_passage_variants(seed, 20)
    ]
    rows = [(None if n % 13 == 0 else n // 2 - 9, text) for n, text in enumerate(texts)]
    expected = collect_sorted(remove_repeated_passages(documents(spark, rows)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collect_sorted(remove_repeated_passages(documents(spark, rows * 2)))
    assert any(row[-1] for row in expected) and actual == sort_rows(expected * 2)


@pytest.mark.parametrize("lot_windows", [1, 300, 10**6])
def test_shared_windows_resolve_to_earliest_document_for_any_batch_size(
    monkeypatch, lot_windows
):
    def apply_by_key(table, key, func):
        batches = passages._rebatch_by_key(table.sort_by(key).to_batches(5), key)
        return pa.Table.from_batches(
            pa.record_batch(c) for batch in batches for c in func(batch)
        )

    monkeypatch.setattr("airtally.llm.texts.PORTION_BYTES", 1)
    monkeypatch.setattr(collisions, "_LOT_WINDOWS", lot_windows)
    monkeypatch.setattr(passages, "_GROUPED_BYTES", 1)
    texts = make_passage_variants(2, 30)
    docs_by_signature = {}
    for doc, text in enumerate(texts):
        for signature in np.unique(min_hashes(text)).view(np.int64).tolist():
            docs_by_signature.setdefault(signature, []).append(doc)
    shared = apply_by_key(bucket_windows(texts), "bucket", collisions.shared_windows)
    assert {
        (row["doc"], window["signature"], window["source"])
        for row in apply_by_key(shared, "lot", collisions.by_document).to_pylist()
        for window in np.frombuffer(row["collisions"], collisions._COLLISION_DTYPE)
    } == {
        (doc, sig, docs[0])
        for sig, docs in docs_by_signature.items()
        if docs[1:]
        for doc in docs
    }


def test_windows_of_frequent_passage_do_not_skew_buckets():
    bucketed = bucket_windows([random_words("common", 50)] * 2000).to_pydict()
    sizes = np.bincount(bucketed["bucket"], list(map(len, bucketed["windows"])), 64)
    assert sizes.max() < 1.5 * sizes.mean()


def test_handles_edge_case_rows(spark):
    copies = [
        (9100, f"Keep\nthis.  {re.sub(' ', '\t', prose('long', 150_000))}\n", "web"),
        (9101, f"{prose('twice', 70)} Ünïcödé", "web"),
        (9101, f"{prose('twice', 70)} Ünïcödé", "web"),
        (None, prose("two texts", 70), "web"),
    ]
    docs = with_clashing_columns(documents(spark, edge_case_rows() + copies))
    actual = remove_repeated_passages(docs)
    assert actual.columns == docs.columns + RESULT_COLUMNS
    assert collect_sorted(
        actual.select("doc_id", "text", "removed_words")
    ) == sort_rows(
        [(doc_id, text, 0) for doc_id, text, _ in edge_case_rows()]
        + [(9100, "Keep\nthis.", 150_000), *[(9101, "Ünïcödé", 70)] * 2, (None, "", 70)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
