"""Builders for small test inputs. All log lines, ids and names in the tests are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airtally.operators import provinces
from airtally.sinks.store import Store

ABSENT = object()
PROVINCES = ["100 Alder", "200\tBirch", "210 Cedar", "571 Damson", "572 Damson"]

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
SCHEMAS = {
    "recharge_log": {"line_id": _LONG, "file_name": _TEXT, "line_text": _TEXT},
    "topic_records": {
        "topic_name": _TEXT,
        "partition_no": pa.int32(),
        "record_offset": _LONG,
        "record_ts": _INSTANT,
        "record_key": _TEXT,
        "record_value": _TEXT,
    },
    "province_lines": {"line_no": _LONG, "line_text": _TEXT},
    "province_edits": {"edit_no": _LONG, "edited_at": _INSTANT, "line_text": _TEXT},
    "consumer_offsets": {
        "group_id": _TEXT,
        "topic_partition": _TEXT,
        "until_offset": _LONG,
    },
    "counter_store": {"hash_key": _TEXT, "field_name": _TEXT, "field_value": _DOUBLE},
    "failure_inserts": {"hour_key": _TEXT, "province": _TEXT, "fail_count": pa.int32()},
    "province_inserts": {
        "province": _TEXT,
        "success_count": _DOUBLE,
        "order_count": _DOUBLE,
    },
    "money_inserts": {
        "hour_key": _TEXT,
        "success_count": _DOUBLE,
        "money_sum": _DOUBLE,
    },
}


def parse_timestamp(timestamp: str, offset_seconds: float = 0) -> datetime:
    start = datetime.strptime(timestamp[:14], "%Y%m%d%H%M%S").replace(tzinfo=UTC)
    return start + timedelta(seconds=offset_seconds)


def shift_timestamp(timestamp: str, seconds: float) -> str:
    return parse_timestamp(timestamp, seconds).strftime("%Y%m%d%H%M%S")


def notify(
    request_id, province_code="100", result="0000", fee="10", after=5, **fields
) -> str:
    """Build a notification line delayed by ``after`` seconds; ``fields`` add or override keys."""
    defaults = {
        "serviceName": "reChargeNotifyReq",
        "requestId": request_id,
        "provinceCode": province_code,
        "bussinessRst": result,
        "chargefee": fee,
    }
    if "receiveNotifyTime" not in fields:
        defaults["receiveNotifyTime"] = shift_timestamp(request_id, after) + "500"
    return _to_json_line(defaults | fields)


def send(
    request_id, province_code="100", result="0000", fee="10", after=0, **fields
) -> str:
    """Build a send line for a 250 ms call that starts ``after`` seconds past the request time."""
    start = shift_timestamp(request_id, after)
    defaults = {
        "serviceName": "sendRechargeReq",
        "requestId": request_id,
        "provinceCode": province_code,
        "bussinessRst": result,
        "startReqTime": start + "100",
        "endReqTime": start + "350",
        "shouldfee": fee,
    }
    return _to_json_line(defaults | fields)


def _to_json_line(fields: dict) -> str:
    present = {name: value for name, value in fields.items() if value is not ABSENT}
    return json.dumps(present, separators=(",", ":"), ensure_ascii=False)


def as_records(lines: Iterable[str | None], first_offset: int = 0) -> list[tuple]:
    """Convert lines to topic records with consecutive offsets in a single partition."""
    published_at = parse_timestamp("20240301120000")
    return [
        ("main", 0, n, published_at, None, line)
        for n, line in enumerate(lines, first_offset)
    ]


def arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def log_rows(lines: Iterable[str]) -> list[tuple]:
    return [(10 * n, f"gateway{n % 3}.json", line) for n, line in enumerate(lines)]


def make_log_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return spark.createDataFrame(arrow_table("recharge_log", log_rows(lines)))


def make_lookup_df(spark: SparkSession, lines: Iterable[str] = PROVINCES) -> DataFrame:
    numbered_lines = arrow_table("province_lines", enumerate(lines, 1))
    return provinces.lookup(spark.createDataFrame(numbered_lines))


def add_file(table_dir: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Add a Parquet file to a table atomically, so a stream never reads a partial file."""
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(arrow_table(table_name, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"part-{part_number:04d}.parquet")
    return str(table_dir)


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_dataset(data_dir: Path, lines=(), provinces=PROVINCES, **tables) -> str:
    """Write every input table to ``data_dir``; unspecified tables are empty."""
    tables = {
        "recharge_log": log_rows(lines),
        "province_lines": enumerate(provinces, 1),
        **tables,
    }
    for name in SCHEMAS:
        add_file(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def remove_last_commit(store: Store) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before a batch commits."""
    (commits_dir,) = Path(store.root).glob("_checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
