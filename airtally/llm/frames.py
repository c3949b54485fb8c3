"""DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, pmod, struct, xxhash64

from airtally.session import materialize, settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and clean up the upstream shuffle files."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        cleanup_enabled_df = rows.select("*")
    return materialize(cleanup_enabled_df)


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt values for a hot key: a few per shuffle partition."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> Column:
    """Return the key that identifies and sorts documents: id (nulls last), then text digest.

    Rows with the same key are duplicates of one document.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("long").alias("id"),
        xxhash64("text").alias("digest"),
    )


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name clashes with temporary columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``pack_row`` struct. ``results`` replace same-named columns or are appended."""
    columns = {name: col("row")[name] for name in rows.schema["row"].dataType.names}
    original_names = {name.lower(): name for name in columns}
    columns |= {
        original_names.get(name, name): value for name, value in results.items()
    }
    return rows.select(*(value.alias(name) for name, value in columns.items()))


def salted_join(
    rows: DataFrame, table: DataFrame, join_keys: list[str], spread_by: str
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, which must have one row for each of their join keys.

    Rows are salted by ``spread_by`` to spread each key across many tasks. Each lookup row is
    replicated only for the salt values that occur, so rare keys need no extra copies.
    """
    salt = pmod(xxhash64(spread_by), lit(salt_count(rows.sparkSession)))
    salted_df = rows.withColumn("salt", salt)
    replicated_df = (
        salted_df.select(*join_keys, "salt").distinct().join(table, join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"]).drop("salt")
