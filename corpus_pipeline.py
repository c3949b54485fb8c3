"""From raw documents to the tokens of a training mix.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the
output of the previous stage, and all but the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from airtally.llm import bpe, mixing, passages, reports, simhash
from airtally.llm.frames import unpack_row, pack_row
from airtally.session import build_session, new_work_folder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. All documents pass if there are no labels."""
    score = reports.quality_score(docs, reports.read_table(spark, sf_dir, "labels"))
    return docs.filter(score >= reports.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near duplicates."""
    return simhash.drop_near_duplicates(docs, **reports.SIMHASH_PARAMS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, and drop documents emptied by the removal."""
    deduped_df = passages.remove_repeated_passages(
        _pack_passthrough_columns(docs, "doc_id")
    )
    return _restore_with_new_text(
        deduped_df.filter((col("removed_words") == 0) | (col("text") != ""))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. Upsampled documents are repeated with the same id."""
    weights = mixing.assign_cyclic_weights(docs, reports.SOURCE_WEIGHTS)
    plan = mixing.plan_mix(
        _pack_passthrough_columns(docs, "doc_id", "source"),
        weights,
        **reports.MIX_PARAMS,
    )
    return _restore_with_new_text(mixing.apply_mix_plan(plan))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids."""
    return bpe.encode(docs, reports.default_tokenizer(spark))


STAGES = [
    ("quality_classifier", keep_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared work directory."""
    work_dir = new_work_folder(spark, "corpus")
    docs = reports.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``text`` and ``required_cols``, packing the rest in a struct to avoid overwrites."""
    passthrough = pack_row().withField("text", lit(None).cast("string"))
    return docs.select(passthrough.alias("row"), "text", *required_cols)


def _restore_with_new_text(packed_df: DataFrame) -> DataFrame:
    """Unpack the original rows with the updated ``text``, recomputing ``n_chars`` if present."""
    updated_cols = {"text": col("text")}
    if "n_chars" in packed_df.schema["row"].dataType.names:
        updated_cols["n_chars"] = coalesce(length("text"), "row.n_chars")
    return unpack_row(packed_df, **updated_cols)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
