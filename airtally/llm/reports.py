"""Run each operator with production settings on a full table from a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from airtally.llm import (
    approximate_search,
    bpe,
    chat,
    exact_search,
    mixing,
    sharding,
    simhash,
)
from airtally.llm.frames import settle
from airtally.llm.passages import remove_repeated_passages
from airtally.llm.quality import fit_quality, length_bucket
from airtally.llm.toxicity import fit_toxicity
from airtally.llm.vectors import is_finite
from airtally.session import new_work_folder

NEIGHBOURS = 5
QUERY_ID_STEP = 50
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SHARDS = 16
SIMHASH_PARAMS = {"shingle_words": 3, "radius": 2}
SOURCE_WEIGHTS = (3, 1, 2)
MIX_PARAMS = {"share": 1.5, "max_epochs": 2}
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(spark: SparkSession) -> bpe.Tokenizer:
    """Load the ``RANK_FILE`` vocabulary from the local directory set in ``TOKENIZER_DIR``."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"]).absolute()
    return bpe.load_tokenizer(spark, f"file://{tokenizer_dir / RANK_FILE}")


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a text-only model on ``labels.quality`` and return its score column for ``text``."""
    metadata = [length_bucket("text")]
    train_labels = labels.select("doc_id", col("quality").alias("label"))
    return fit_quality(docs, train_labels, metadata).score("text", metadata)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five embeddings by inner product for every 50th id, quantised to 1/256 steps."""
    quantised = transform("vector", lambda x: floor(256 * x.cast("double")))
    vectors = (
        _read_embeddings(spark, data_dir)
        .filter(is_finite("vector"))
        .withColumn("vector", quantised)
    )
    neighbours = exact_search.top_k(
        exact_search.build_index(vectors), _select_queries(vectors), NEIGHBOURS
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every 50th id."""
    vectors = _read_embeddings(spark, data_dir)
    index = approximate_search.build_index(vectors)
    queries = _select_queries(vectors)
    probes = approximate_search.probes_for_recall(index, queries, NEIGHBOURS)
    neighbours = approximate_search.nearest(index, queries, NEIGHBOURS, probes)
    return neighbours.withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    score = quality_score(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _predict_labels(docs, held_out, score, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity(docs, labels.select("doc_id", col("toxic").alias("label")))
    return _predict_labels(docs, held_out, model.score("text"), TOXICITY_THRESHOLD)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report the removed spans."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes. ``slot`` is the position in the shard."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    records = settle(
        sharding.with_hash_and_size(docs)
        .withColumn("text_crc32", checksum)
        .drop("text")
    )
    slot_map_dir = new_work_folder(spark, "slot-maps")
    sharding.rebalance(records, sharding.SlotMap.initial(SHARDS)).save(
        spark, slot_map_dir
    )
    slot_map = sharding.SlotMap.load(spark, slot_map_dir)
    return sharding.with_shard_position(sharding.assign(records, slot_map)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate class."""
    classes = simhash.near_duplicate_classes(
        read_table(spark, data_dir, "documents"), **SIMHASH_PARAMS
    )
    return classes.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample from each document for a mix 1.5 times the corpus size."""
    size = mixing.word_count("text").alias("size")
    doc_sizes = settle(
        read_table(spark, data_dir, "documents").select("doc_id", "source", size)
    )
    weights = mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(doc_sizes, weights, size=col("size"), **MIX_PARAMS).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding any that another conversation continues."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), default_tokenizer(spark)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = read_table(spark, data_dir, "embeddings")
    return embeddings.select(
        col("vec_id").alias("id"), col("embedding").alias("vector")
    )


def _select_queries(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("id") % QUERY_ID_STEP == 0)


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Documents with a null id have no label and get -1."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds, lit(-1)
    )


def _predict_labels(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
