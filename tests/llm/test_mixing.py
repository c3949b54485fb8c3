"""Test per-source targets against iterative redistribution, and data mixes against their budgets."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from airtally.llm import mixing
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    get_executed_plan,
    prose,
    collect_sorted,
    with_clashing_columns,
)


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(rows, share, max_epochs):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining = share * sizes.total() - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = [
            name
            for name, target in targets.items()
            if target > max_epochs * sizes[name]
        ]
        if not over_cap:
            return capped | targets
        capped |= {name: max_epochs * sizes[name] for name in over_cap}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = ["hot"] * 5 + ["Zebra", "apple", "é", "𝔞", "￮", "", None]
    regular_rows = [
        (n, prose(n, rng.randrange(2000)), rng.choice(sources)) for n in range(300)
    ]
    return [
        *regular_rows,
        *edge_case_rows(),
        (400, " ", "wordless"),
        (401, "a b c", "tiny"),
    ]


def build_mix_plan(docs, share=1.5, max_epochs=2, **options):
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    return mixing.plan_mix(docs, weights, share, max_epochs, **options)


@pytest.mark.parametrize("share, max_epochs", [(1.5, 2), (0.1, 1), (5, 3)])
def test_each_source_meets_its_target(spark, rows, share, max_epochs):
    plan = build_mix_plan(
        with_clashing_columns(documents(spark, rows)), share, max_epochs
    ).collect()
    assert len(plan) == len(rows) and {row["key"] for row in plan} == {"my key"}
    assert all(0 <= row.taken <= max_epochs * row["size"] for row in plan)
    assert all(row["size"] == count_words(row.text) for row in plan)
    for source, target in reference_targets(rows, share, max_epochs).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(math.isclose(row.target, target) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [row.taken / row["size"] for row in source_rows if row["size"]] or [0]
        assert (
            sum(epoch % 1 > 0 for epoch in epochs) <= 1
            and max(epochs) - min(epochs) <= 1
        )


def test_sampling_depends_on_seed_not_partitioning(spark, rows):
    docs = documents(spark, rows)
    baseline = collect_sorted(build_mix_plan(docs).drop("text"))
    assert collect_sorted(build_mix_plan(docs.repartition(7)).drop("text")) == baseline
    assert collect_sorted(build_mix_plan(docs, seed=1).drop("text")) != baseline


def test_mix_matches_planned_word_counts_without_python_udfs(spark, rows):
    mix = mixing.apply_mix_plan(build_mix_plan(documents(spark, rows)))
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(mix))
    word_counts = Counter()
    for row in mix.collect():
        word_counts[row.source] += count_words(row.text)
        assert any(
            text.startswith(row.text)
            for doc_id, text, _ in rows
            if doc_id == row.doc_id and text
        )
    for source, target in reference_targets(rows, 1.5, 2).items():
        assert abs(word_counts[source] - target) <= 0.5


def test_custom_weights_and_token_counts_override_defaults(spark):
    docs = documents(spark, [(n, "", "abc"[n % 3]) for n in range(30)])
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 4.0), ("gone", 9.0)], ["source", "weight"]
    )
    plan = mixing.plan_mix(
        docs.withColumn("size", lit(10)), weights, 0.25, size=col("size")
    )
    assert collect_sorted(plan.groupBy("source").sum("taken")) == [
        ("a", 15),
        ("b", 60),
        ("c", 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mixing.apply_mix_plan(build_mix_plan(documents(spark, []))).isEmpty()
