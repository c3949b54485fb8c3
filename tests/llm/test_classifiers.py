"""Test the quality and toxicity classifiers on held-out rows. Spam and insults are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from airtally.llm.quality import QualityModel, fit_quality
from airtally.llm.toxicity import fit_toxicity
from airtally.llm.training import Bags, SampleLimits, labelled_sample
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    get_executed_plan,
    collect_sorted,
    with_clashing_columns,
    random_words,
)

LABELS_SCHEMA = "doc_id long, label int"
VOCABULARY = random_words("vocabulary", 500)


def random_text(seed, *extra_words, size=60):
    return " ".join([*random.Random(seed).choices(VOCABULARY, k=size), *extra_words])


def make_labelled_docs(spark, rows):
    """Build the document and label DataFrames from (label, text[, source]) tuples."""
    docs = documents(spark, [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)])
    return docs, spark.createDataFrame(
        list(enumerate(row[0] for row in rows)), LABELS_SCHEMA
    )


def scores(spark, score_col, rows):
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    return [row[1] for row in sorted(docs.select("doc_id", score_col).collect())]


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(10)
    parameters = rng.normal(0, 0.3, (9, 5))
    values = rng.normal(size=9).astype(np.float32)
    logit = parameters[:, 0] @ values + sum(
        parameters[a, 1:] @ parameters[b, 1:] * values[a] * values[b]
        for a, b in combinations(range(9), 2)
    )
    [actual], _ = QualityModel(parameters, None, None).forward(
        Bags.of(([0] * 9, range(9), values))
    )
    assert actual == pytest.approx(1 / (1 + np.exp(-logit)))


def test_quality_separates_prose_from_spam_at_any_position(spark):
    def make_examples(seed):
        text = random_text(seed)
        return [
            (1, text),
            (0, text.upper().replace(" ", "!! ")),
            (0, f"{text[:15]} " * 30),
        ]

    model = fit_quality(
        *make_labelled_docs(
            spark, [row for seed in range(60) for row in make_examples(seed)]
        )
    )
    trailing_spam = (0, random_text(0, size=3000) + " BUY!! NOW!!" * 20_000)
    held_out = [
        trailing_spam,
        *(row for seed in range(100, 130) for row in make_examples(seed)),
    ]
    predictions = scores(spark, model.score("text"), [row[1:] for row in held_out])
    assert [round(score) for score in predictions] == [row[0] for row in held_out]


def test_quality_learns_nonlinear_word_metadata_interaction(spark):
    def make_example(seed):
        topic = ("code", "verse")[seed % 2]
        source = ("forge", "library")[seed // 2 % 2]
        return (
            int((topic == "code") == (source == "forge")),
            random_text(seed, topic, size=3),
            source,
        )

    model = fit_quality(
        *make_labelled_docs(spark, [make_example(seed) for seed in range(2000)]),
        ["source"],
    )
    held_out = [make_example(seed) for seed in range(3000, 3100)]
    predictions = scores(
        spark, model.score("text", ["source"]), [row[1:] for row in held_out]
    )
    assert (
        np.mean([round(score) == row[0] for score, row in zip(predictions, held_out)])
        > 0.95
    )


def test_toxicity_detects_unseen_misspellings_and_insults_at_end_of_long_text(spark):
    insults = ["grumbleworm", "snarfhead", "blatherpig"]
    rows = [
        (1, random_text(n, insults[n % 3])) if n % 5 == 0 else (0, random_text(n))
        for n in range(400)
    ]
    model = fit_toxicity(*make_labelled_docs(spark, rows))
    toxic = [
        random_text(1000, word) for word in ("grumblewurm", "SNARFHEADS!", "blatherp1g")
    ]
    toxic.append(random_text(1001, "snarfhead", size=50_000))
    clean = [random_text(seed) for seed in range(1000, 1030)] + [
        random_text(1001, size=50_000)
    ]
    predictions = scores(spark, model.score("text"), zip(toxic + clean))
    assert min(predictions[: len(toxic)]) > 0.7 and max(predictions[len(toxic) :]) < 0.1


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_edge_case_scores_are_independent_of_partitioning(spark, fit):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    label_rows = [
        (9001, 0),
        (9004, 1),
        (9005, 1),
        (9006, None),
        (9007, 0),
        (9007, 1),
        (None, 1),
        (5, 0),
    ]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    scored = docs.select("doc_id", fit(docs, labels, steps=5).score("text"))
    actual = collect_sorted(scored)
    assert len(actual) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in actual
    )
    assert dict(actual)[9001] == dict(actual)[
        9002
    ] and "Exchange" not in get_executed_plan(scored)
    docs = docs.repartition(5)
    assert (
        collect_sorted(docs.select("doc_id", fit(docs, labels, steps=5).score("text")))
        == actual
    )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_scores_default_to_half_without_labels(spark, fit):
    docs, labels = make_labelled_docs(spark, [])
    score_col = fit(docs, labels).score("text")
    assert docs.select(score_col).isEmpty()
    assert scores(spark, score_col, [("any text",), (None,)]) == [0.5, 0.5]


def test_sample_respects_document_and_byte_limits(spark):
    docs, labels = make_labelled_docs(
        spark, [(1, "x" * size) for size in range(1, 101)]
    )
    assert labelled_sample(docs, labels, SampleLimits(documents=30)).count() == 30
    assert labelled_sample(docs, labels, SampleLimits(text_bytes=56)).count() == 10
