"""Column expressions that derive keys from strings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, sha2, unhex


def digest(text: Column | str) -> Column:
    """Hash a whole line with SHA-256, to shuffle and store 32 bytes instead of up to 40 KB."""
    return unhex(sha2(text, 256)).alias("digest")


def topic_partition() -> Column:
    """Build the key that identifies a record's topic partition in saved offsets.

    Topic names may themselves contain ``-``, so this key is only ever built and compared,
    never parsed.
    """
    return concat_ws("-", "topic_name", "partition_no").alias("topic_partition")
