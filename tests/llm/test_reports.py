"""Tests for the reports on sample data and on synthetic edge-case and empty tables."""

import hashlib
import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from airtally.llm import reports
from airtally.llm.__main__ import REPORTS, main
from airtally.llm.statements import EXACT_NEIGHBOURS_SQL
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import documents, edge_case_rows, with_clashing_columns
from tests.llm.test_bpe import tiktoken_encoding
from tests.llm.test_chat import SCHEMA as TURNS
from tests.llm.test_mixing import reference_targets
from tests.llm.test_simhash import reference_clusters
from tests.llm.test_vector_search import EDGE_CASE_VECTORS, INVALID_VECTORS
from tests.sessions import side_by_side


@pytest.fixture(scope="module")
def docs(sample_dir):
    return (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


def index_by_doc_id(report_df):
    return report_df.toPandas().set_index("doc_id").sort_index()


def test_exact_neighbours_match_reference_sql(spark, sample_dir):
    expected = run_sql(EXACT_NEIGHBOURS_SQL, sample_dir)
    assert_same_table(reports.exact_neighbours(spark, sample_dir), expected)


def test_approximate_neighbours_meet_recall_target(spark, sample_dir):
    vectors = pd.read_parquet(f"{sample_dir}/embeddings.parquet").set_index("vec_id")[
        "embedding"
    ]
    unit_vectors = pd.DataFrame(
        [vec / np.linalg.norm(vec) for vec in vectors], vectors.index
    )
    expected = {
        (query_id, vec_id)
        for query_id in unit_vectors.index[unit_vectors.index % 50 == 0]
        for vec_id in (unit_vectors.drop(query_id) @ unit_vectors.loc[query_id])
        .nlargest(5)
        .index
    }
    actual = (
        reports.approximate_neighbours(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "report, label, folds, held_out, accuracy",
    [
        (reports.quality_scores, "quality", 5, 0, 0.98),
        (reports.toxicity_scores, "toxic", 3, 1, 0.95),
    ],
)
def test_classifiers_meet_holdout_accuracy_without_label_leakage(
    spark, sample_dir, docs, tmp_path, report, label, folds, held_out, accuracy
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet").set_index("doc_id")
    holdout_ids = [
        doc_id
        for doc_id in labels.index
        if zlib.crc32(str(doc_id).encode()) % folds == held_out
    ]
    actual = index_by_doc_id(report(spark, sample_dir))
    assert actual.index.equals(docs.index) and actual.held_out[
        labels.index
    ].sum() == len(holdout_ids)
    assert (
        actual.predicted[holdout_ids] == labels[label][holdout_ids]
    ).mean() >= accuracy

    labels.loc[holdout_ids, label] = 1 - labels[label][holdout_ids]
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang="xx", source="one").reset_index().to_parquet(
        tmp_path / "documents.parquet"
    )
    assert index_by_doc_id(report(spark, str(tmp_path))).equals(actual)


def test_shards_are_balanced_and_contiguously_numbered(spark, sample_dir, docs):
    actual = index_by_doc_id(reports.shard_assignments(spark, sample_dir))
    sizes = actual.groupby("shard")["size"].sum()
    assert list(actual.text_crc32) == [zlib.crc32(text.encode()) for text in docs.text]
    assert list(sizes.index) == list(range(16)) and sizes.max() <= 1.01 * sizes.min()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in actual.groupby("shard").slot
    )


def test_simhash_clusters_match_brute_force(spark, sample_dir, docs):
    clusters = reference_clusters(list(docs.text.items()))
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in clusters
    ]
    assert sorted(reports.simhash_classes(spark, sample_dir).collect()) == expected


def test_source_mix_meets_per_source_targets(spark, sample_dir, docs):
    sampled_by_source = (
        index_by_doc_id(reports.source_mix(spark, sample_dir))
        .taken.groupby(docs.source)
        .sum()
    )
    targets = reference_targets(
        docs[["text", "source"]].itertuples(), share=1.5, max_epochs=2
    )
    assert sampled_by_source.to_dict() == pytest.approx(targets, abs=0.5)


def test_tokens_match_tiktoken_and_round_trip(spark, sample_dir, docs):
    encoded = tiktoken_encoding().encode_ordinary_batch(list(docs.text))
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (packed, text.encode())),
        )
        for (doc_id, text), ids in zip(docs.text.items(), encoded)
        for packed in [struct.pack(f"<{len(ids)}I", *ids)]
    ]
    assert sorted(reports.token_round_trip(spark, sample_dir).collect()) == expected


def test_cli_writes_all_sample_chat_turns(spark, sample_dir, tmp_path):
    main(["rendered_chats", "--data", sample_dir, "--output", str(tmp_path / "chats")])
    turns = pd.read_parquet(f"{sample_dir}/conversations.parquet").sort_values("turn")
    rendered_turns = "<|im_start|>" + turns.role + "\n" + turns.text + "<|im_end|>\n"
    actual = pd.read_parquet(tmp_path / "chats").set_index("conv_id").text
    assert actual.to_dict() == rendered_turns.groupby(turns.conv_id).sum().to_dict()


@pytest.fixture(scope="module")
def unusual_dirs(spark, tmp_path_factory):
    """Return directories of edge-case and empty tables whose extra columns reuse output names."""
    vectors = [(0, [1.0, 0.5]), *EDGE_CASE_VECTORS, *INVALID_VECTORS]
    labels = [(9001, 0, None), (9004, None, 1), (9005, 1, 0), (None, 1, 1)]
    tables = {
        "documents": documents(spark, edge_case_rows()),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "embeddings": spark.createDataFrame(
            vectors, "vec_id long, embedding array<float>"
        ),
        "conversations": spark.createDataFrame(
            [(1, None, None, None), (None,) * 4], TURNS
        ),
    }
    output_names = "score held_out size shard slot position fingerprint target taken ids passages part"
    clashing_columns = dict.fromkeys(output_names.split(), lit("mine"))
    base_dir = tmp_path_factory.mktemp("in")
    for name, df in tables.items():
        df = with_clashing_columns(df).withColumns(clashing_columns)
        df.write.parquet(f"{base_dir}/odd/{name}.parquet")
        df.limit(0).write.parquet(f"{base_dir}/empty/{name}.parquet")
    return f"{base_dir}/odd", f"{base_dir}/empty"


@pytest.mark.parametrize("report", REPORTS)
@side_by_side
def test_reports_handle_edge_case_and_empty_tables(spark, unusual_dirs, report):
    edge_case_df, empty_df = (report(spark, data_dir) for data_dir in unusual_dirs)
    expected_counts = {
        "exact_neighbours": 5,
        "approximate_neighbours": 4,
        "rendered_chats": 1,
    }
    assert len(edge_case_df.collect()) == expected_counts.get(
        report.__name__, len(edge_case_rows())
    )
    assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes
