"""Small test corpora. All words, chat turns and vectors are synthetic."""

import random
import string
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that operators use for their intermediate columns.
CLASHING_COLUMNS = "row doc group stretch key salt first label repeat spans version id vector a.b".split()


def random_words(seed: object, count: int) -> list[str]:
    """Generate random words that are very unlikely to collide across seeds."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


@cache
def prose(seed: object, count: int) -> str:
    return " ".join(random_words(seed, count))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples; source defaults to ``web``."""
    padded = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(padded, "doc_id long, text string, source string")


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank texts, a very long text and word, and duplicate rows and ids."""
    return [
        (9001, None, "web"),
        (9002, "", "web"),
        (9003, " \t\r\n\x0b\x0c", None),
        (9004, "Ünïcödé WORDS 语言 \x00 🙂", "books"),
        (9005, prose("long", 150_000), "books"),
        (9006, "x" * 200_000, "web"),
        (9007, prose("twice", 70), "web"),
        (9007, prose("twice", 70), "web"),
        (9008, prose("one id", 70), None),
        (9008, prose("two texts", 70), "web"),
        (None, prose("nameless", 70), "web"),
        (None, None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(f"my {name}").alias(name) for name in CLASHING_COLUMNS))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows in a deterministic order, independent of the query plan."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
