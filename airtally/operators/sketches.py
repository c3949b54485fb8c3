"""Approximate request id queries using HyperLogLog, frequent-items sketches and Bloom filters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from airtally.operators import provinces
from airtally.sizing import broadcast_if_small

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
DISTINCT_LOG2_REGISTERS = 14
# Two ids per 64-bit word and eight bits per id give a false positive rate of about 1 in 3,000.
IDS_PER_WORD = 2
BITS_PER_ID = 8
# Each 6-bit slice of a hash's upper bits selects one bit position in the word.
_BIT_SHIFTS = range(64 - 6 * BITS_PER_ID, 64, 6)
_SPLITS_PER_SHARD = 16
# A frequent-items sketch with C counters has an error below 3 N / C over N events.
_COUNTERS_PER_FREQUENT_ID = 12
# Pre-merge the per-task sketches in this many groups, so no single task receives them all.
_MERGE_GROUPS = 512


def build_distinct_order_sketches(
    notifications: DataFrame, province_lookup: DataFrame
) -> DataFrame:
    """Count notifications and build a HyperLogLog sketch of request ids per day and province."""
    by_code = notifications.groupBy("day", "province_code").agg(
        count("*").alias("notify_count"),
        hll_sketch_agg("request_id", DISTINCT_LOG2_REGISTERS).alias("sketch"),
    )
    return (
        provinces.left_join_province(by_code, province_lookup)
        .groupBy("day", "province")
        .agg(
            F.sum("notify_count").alias("notify_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders from the sketches at each level of the day and province cube."""
    levels = lit(["day_province", "day", "province", "total"])
    return (
        sketches.cube("day", "province")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.sum("notify_count").alias("notify_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_orders"),
        )
        .select("level", "day", "province", "notify_count", "distinct_orders")
    )


def find_frequent_ids(events: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Find request ids that occur in more than N / ``threshold_divisor`` of N events, in one pass.

    Each task builds a Spark frequent-items sketch (Anderson et al., "A High-Performance Algorithm
    for Identifying Frequent Items in Data Streams", 2017), and only the sketches are shuffled.
    Estimates never undercount, and overcount by less than N / (4 * threshold_divisor). The result
    therefore includes every frequent id and none below three quarters of the threshold.
    """
    num_counters = _COUNTERS_PER_FREQUENT_ID * threshold_divisor
    partial_sketches = events.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("line_count"),
        expr(f"approx_top_k_accumulate(request_id, {num_counters})").alias("sketch"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * threshold_divisor})"
    # Spark cannot combine zero sketches. Group by a constant so that empty input yields no group.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("line_count").alias("line_count"), expr(top_k_sql).alias("leaders")
    )
    return (
        merged.selectExpr(
            "line_count", "inline(leaders) AS (request_id, line_estimate)"
        )
        .filter(f"line_estimate * {threshold_divisor} > line_count")
        .drop("line_count")
    )


def build_sent_id_bloom_filter(sends: DataFrame, shards: int = 1) -> DataFrame:
    """Build ``shards`` blocked Bloom filters of sent ids per hour: (hour, shard, shards, words).

    Each filter is sized for its own id count, and all bits of an id fall in one 64-bit word.
    """

    @arrow_udf("array<bigint>")
    def bloom_words_udf(hash_sets: pa.Array) -> pa.Array:
        return pa.array(
            [_build_bloom_words(hashes.values.to_numpy()) for hashes in hash_sets],
            hash_sets.type,
        )

    hash_sets = sends.groupBy("hour", _shard_id(shards)).agg(
        collect_set(_id_hash()).alias("hashes")
    )
    words = bloom_words_udf("hashes").alias("words")
    return hash_sets.select("hour", "shard", lit(shards).alias("shards"), words)


def find_unmatched_notifications(
    notifications: DataFrame, bloom_filters: DataFrame
) -> DataFrame:
    """Return notifications whose id is definitely not in a ``build_sent_id_bloom_filter`` result.

    The filters are broadcast if small enough. Otherwise both sides of the join are plain shuffles,
    so Spark can split the skewed partition of a stuck order across as many tasks as it needs.
    """
    (shards,) = bloom_filters.select("shards").first() or [1]
    hashed = notifications.select("*", _id_hash().alias("id_hash"), _shard_id(shards))
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((id_hash >> {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    might_contain = expr(f"(~words[pmod(id_hash, size(words))] & ({bitmask_sql})) = 0")
    filters = bloom_filters.selectExpr(
        "hour AS filter_hour", "shard AS filter_shard", "words"
    )
    join_condition = expr("hour = filter_hour AND shard = filter_shard") & might_contain
    unmatched = hashed.join(
        broadcast_if_small(filters, bloom_filters), join_condition, "left_anti"
    )
    return unmatched.select(*notifications.columns)


def estimate_filter_shards(log: DataFrame) -> int:
    """Choose a shard count that limits each shard to a few splits' ids, even for a one-hour log."""
    return 1 + log.rdd.getNumPartitions() // _SPLITS_PER_SHARD


def _id_hash() -> Column:
    return xxhash64("request_id")


def _shard_id(shards: int) -> Column:
    return pmod(F.hash("request_id"), lit(shards)).alias("shard")


def _build_bloom_words(hashes: np.ndarray) -> np.ndarray:
    """Build a filter's word array. Its length is odd so every hash bit affects the word index."""
    words = np.zeros(len(hashes) // IDS_PER_WORD | 1, np.int64)
    bitmasks = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in _BIT_SHIFTS]
    )
    np.bitwise_or.at(words, hashes % len(words), bitmasks)
    return words
