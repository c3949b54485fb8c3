"""Convert a chat log into training text.

A service that logs the full history with every request stores each conversation many times, with
each snapshot a prefix of the next. Only maximal conversations, those that are not a proper prefix
of another, are rendered.

The log has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers only define
the order: gaps are allowed, nulls sort last, and ties are broken by role, then by text digest.
Duplicate rows count once. A null text becomes an empty string, a null role becomes ``unknown``, and
rows with a null ``conv_id`` are dropped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    isnotnull,
    least,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airtally.functions.text import digest
from airtally.llm.frames import settle
from airtally.llm.prefix_sums import with_running_totals

_PARTITION_KEYS = ["group", "stretch"]
_TURN_ORDER = ["turn", "role", "digest"]
_HASH_COLUMNS = ("first_hash", "second_hash")
_MAX_TURN = 2**63 - 1
_BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a turn's role and text, and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


def format_chats(
    log_df: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 4096
) -> DataFrame:
    """Render the maximal conversations, keeping the smallest id among duplicates.

    Returns ``conv_id``, ``part``, ``n_turns``, the number of identical ``copies``, ``text``, and
    ``learned_spans``: the ``[start, end)`` character ranges on which to compute the loss.
    Each conversation is one row, part 0, unless it exceeds ``part_turns`` turns. Its range of turn
    numbers is then split evenly, so that an oversized conversation need not fit in one task.
    Deduplication uses only digests; the texts are shuffled once.
    """
    turns = _partition_turns(log_df.filter(isnotnull("conv_id")), part_turns)
    prefixes = _with_prefix_hashes(turns)
    part_index = row_number().over(Window.partitionBy("group").orderBy("stretch")) - 1
    partitions = prefixes.select(_PARTITION_KEYS).distinct()
    maximal_parts = partitions.join(
        _find_maximal_conversations(prefixes), "group"
    ).withColumn("part", part_index)
    maximal_turns = turns.join(maximal_parts, _PARTITION_KEYS).select(
        "*", digest("text")
    )
    return _render_turns(
        maximal_turns.dropDuplicates([*_PARTITION_KEYS, *_TURN_ORDER]), template
    )


def _partition_turns(log_df: DataFrame, part_turns: int) -> DataFrame:
    """Key each turn by its conversation (``group``) and range partition (``stretch``)."""
    turns = log_df.select(
        col("conv_id").alias("group"),
        col("turn").cast("long").alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turn_number = col("turn").cast("double")
    turn_ranges = turns.groupBy("group").agg(
        ceil(count("*") / part_turns).alias("parts"),
        F.min(turn_number).alias("lowest"),
        (F.max(turn_number) - F.min(turn_number) + 1).alias("extent"),
    )
    oversized = settle(turn_ranges.filter(col("parts") > 1))
    oversized = (
        broadcast(oversized) if oversized.count() <= _BROADCAST_ROWS else oversized
    )
    bucket = floor((turn_number - col("lowest")) / col("extent") * col("parts"))
    partition_id = coalesce(least(bucket, col("parts") - 1), lit(0)).alias("stretch")
    partitioned = turns.join(oversized, "group", "left").select(
        *turns.columns, partition_id
    )
    return partitioned.withColumn("turn", coalesce("turn", lit(_MAX_TURN)))


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute the ``prefix`` ending at each turn: its 1-based depth and its rolling hash.

    The rolling hash is a running sum of 128-bit hashes of each turn and its depth, so it can be
    computed in parallel across the partitions of a long conversation. Once depths are assigned,
    only numeric values are stored and shuffled for each turn.
    """
    deduplicated = settle(
        turns.select(*_PARTITION_KEYS, "turn", "role", digest("text")).distinct()
    )
    numbered = with_running_totals(
        deduplicated.withColumn("turns", lit(1)), _TURN_ORDER, "turns"
    )
    depth = col("running_turns")
    hash_exprs = (
        xxhash64(lit(name), depth, "role", "digest").alias(name)
        for name in _HASH_COLUMNS
    )
    hashed = settle(
        numbered.select(*_PARTITION_KEYS, depth.alias("depth"), *hash_exprs)
    )
    widened = hashed.withColumns(
        {name: col(name).cast("decimal(20, 0)") for name in _HASH_COLUMNS}
    )
    prefix = struct("depth", *(f"running_{name}" for name in _HASH_COLUMNS)).alias(
        "prefix"
    )
    return settle(
        with_running_totals(widened, ["depth"], *_HASH_COLUMNS).select(
            *_PARTITION_KEYS, prefix
        )
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the smallest id and the number of ``copies`` of each distinct maximal conversation.

    Both sides of the anti-join have one row per hash, so common prefixes cause no skew. A prefix
    is a proper prefix if more conversations start with it than end at it.
    """
    conversations = settle(
        prefixes.groupBy("group")
        .agg(F.max("prefix").alias("prefix"))
        .groupBy("prefix")
        .agg(F.min("group").alias("group"), count("*").alias("copies"))
    )
    proper_prefixes = (
        prefixes.select("prefix", lit(1).alias("passing"))
        .union(conversations.select("prefix", -col("copies")))
        .groupBy("prefix")
        .agg(F.sum("passing").alias("passing"))
        .filter(col("passing") > 0)
    )
    return conversations.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(lit(template.before_role), "role", lit(template.after_role))
    body = concat("text", lit(template.after_text))
    turn_text = concat(header, body).alias("piece")
    end_offset = F.sum(length(turn_text)).over(
        Window.partitionBy(*_PARTITION_KEYS).orderBy(*_TURN_ORDER)
    )
    span = struct((col("end") - length(body)).alias("start"), "end")
    loss_spans = collect_list(when(col("role") == template.learned_role, span))
    sorted_texts = sort_array(collect_list(struct("end", turn_text)))["piece"]
    return (
        turns.withColumn("end", end_offset)
        .groupBy(*_PARTITION_KEYS, "part")
        .agg(
            count("*").alias("n_turns"),
            F.max("copies").alias("copies"),
            array_join(sorted_texts, "").alias("text"),
            sort_array(loss_spans).alias("learned_spans"),
        )
        .withColumnRenamed("group", "conv_id")
        .drop("stretch")
    )
