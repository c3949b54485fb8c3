"""Mix sources according to target weights, using only DataFrame functions.

Each source's documents are ordered by a hash. The mix samples them in that order, over multiple
epochs if needed, and stops at the exact word where the source's budget is exhausted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airtally.llm.frames import settle, unpack_row, pack_row
from airtally.llm.prefix_sums import (
    with_running_totals,
    hash_range_partition,
    partition_totals,
)
from airtally.llm.texts import GAP_PATTERN, WORD_PATTERN


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by name, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan by adding ``size``, ``source_size``, ``target`` and ``taken`` columns.

    The total budget is ``share`` times the corpus size, split across sources by ``weights``
    (``source``, ``weight``). Each source's ``target`` is capped at ``max_epochs`` times its size,
    and any excess is redistributed to the others. ``taken`` is the amount sampled from the row
    across all epochs. Per source, it sums to the rounded target.

    Sizes are word counts unless ``size`` supplies another measure, such as tokens. A null source is
    treated as a regular source. Sources without a weight get no budget. Duplicate rows count as
    separate documents.
    """
    size = word_count("text") if size is None else coalesce(size, lit(0)).cast("long")
    keyed = (
        docs.select(pack_row(), _source_join_key(), size.alias("size"))
        .withColumn("key", xxhash64(lit(seed), "row.doc_id", "size"))
        .select("*", hash_range_partition(docs.sparkSession, col("key")))
    )
    totals = settle(partition_totals(keyed, "size"))
    targets = _compute_source_targets(totals, weights, share, max_epochs)
    cumulative = with_running_totals(
        keyed, ["key", "row.doc_id"], "size", totals=totals.join(targets, "group")
    )
    budget = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    full_epochs = call_function("div", budget, source_size)
    remaining_budget = budget % source_size - (col("running_size") - col("size"))
    taken = full_epochs * col("size") + greatest(
        least(remaining_budget, "size"), lit(0)
    )
    output_columns = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_row(cumulative, **output_columns, taken=taken)


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a word-based plan from ``plan_mix`` into one row per sampled document and ``epoch``.

    The document that exhausts a source's budget is truncated at that word. Rows with no words are
    dropped.
    """
    epochs = sequence(lit(0), expr("(taken - 1) div size").cast("int"))
    exploded = plan.filter(col("taken") > 0).withColumn("epoch", explode(epochs))
    remaining = col("taken") - col("epoch") * col("size")
    words = regexp_extract_all("text", lit(GAP_PATTERN + WORD_PATTERN), 0)
    truncated = array_join(F.slice(words, 1, remaining.cast("int")), "")
    return exploded.withColumn(
        "text", when(remaining < col("size"), truncated).otherwise(col("text"))
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("group")


def _compute_source_targets(
    totals: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` by weighted water-filling.

    Sources are sorted by how soon they reach their cap. For each one, assume all preceding sources
    are capped and divide the remaining budget by the remaining weight. The largest of these rates
    is the one that uses up the budget. The unpartitioned windows only process one row per source.
    """
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        totals.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "group", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("most", col("source_size") * float(max_epochs))
    )
    cap_order = Window.orderBy(try_divide("most", "weight").asc_nulls_last(), "group")
    preceding_rows = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(all_rows) * float(share)
    remaining_budget = budget - coalesce(F.sum("most").over(preceding_rows), lit(0))
    preceding_weight = coalesce(F.sum("weight").over(preceding_rows), lit(0))
    remaining_weight = F.sum("weight").over(all_rows) - preceding_weight
    candidate_rate = when(
        col("weight") > 0, try_divide(remaining_budget, remaining_weight)
    )
    budget_per_weight = coalesce(F.max("offer").over(all_rows), lit(0))
    return sources.withColumn("offer", candidate_rate).select(
        "group",
        "source_size",
        least("most", budget_per_weight * col("weight")).alias("target"),
    )
