"""Parse and validate raw log lines into typed events.

Every line is exactly one of: rejected (with a reason), a valid notification, a valid send, or a
record from another service. All jobs use this module, so they classify lines consistently.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    when,
)

from airtally.functions.numbers import amount
from airtally.functions.times import day_of, epoch_seconds, hour_of, minute_of

# Maps log fields, spelled as the gateways write them, to column names.
LOG_FIELDS = {
    "serviceName": "service_name",
    "requestId": "request_id",
    "provinceCode": "province_code",
    "bussinessRst": "result_code",
    "chargefee": "charge_fee",
    "receiveNotifyTime": "receive_notify_time",
    "startReqTime": "start_req_time",
    "endReqTime": "end_req_time",
    "shouldfee": "should_fee",
}
FEE_FIELDS = ("chargefee", "shouldfee")

NOTIFY = "notify"
SEND = "send"
OTHER = "other"
# The service name for each event kind (matched case-insensitively), and the success result code.
SERVICE_NAMES = {NOTIFY: "reChargeNotifyReq", SEND: "sendRechargeReq"}
SUCCESS_CODE = "0000"

# Rejection reasons, in validation order.
BAD_JSON = "bad_json"
BAD_REQUEST_TIME = "request_time"
BAD_NOTIFY_TIME = "notify_time"
BAD_FEE = "fee"
REJECT_REASONS = (BAD_JSON, BAD_REQUEST_TIME, BAD_NOTIFY_TIME, BAD_FEE)

_CORRUPT_RECORD_COLUMN = "_unreadable"
LOG_SCHEMA = ", ".join(
    f"{name} string" for name in [*LOG_FIELDS, _CORRUPT_RECORD_COLUMN]
)
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
}
_SERVICE_NAME_PREFIX = '{"serviceName":"'


def parse_fields(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Parse each line as JSON, adding ``is_object`` and the nine known fields as strings."""
    return lines.select("*", _parse_json(text)).selectExpr(
        "* EXCEPT (parsed)",
        f"parsed IS NOT NULL AND parsed.{_CORRUPT_RECORD_COLUMN} IS NULL AS is_object",
        *(
            f"{_field_text_sql(field, text)} AS {column}"
            for field, column in LOG_FIELDS.items()
        ),
    )


def get_event_kind(service_name: Column) -> Column:
    """Map a service name to ``notify``, ``send`` or ``other``. Exact matches skip the regex."""
    services = SERVICE_NAMES.items()
    exact_matches = (when(service_name == name, kind) for kind, name in services)
    case_insensitive_matches = (
        when(service_name.rlike(rf"(?i)^{name}\z"), kind) for kind, name in services
    )
    return coalesce(*exact_matches, *case_insensitive_matches, lit(OTHER))


def is_notification() -> Column:
    """True for classified lines that are notifications, valid or not."""
    return expr(f"kind = '{NOTIFY}'")


def is_send() -> Column:
    """True for classified lines that are sends, valid or not."""
    return expr(f"kind = '{SEND}'")


def classify(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Parse, cast and validate every line in one pass without a shuffle. Supports streaming.

    Adds the columns of ``parse_fields`` and:

    - ``kind``: notify, send or other; ``reason``: the rejection reason, null for valid lines.
    - ``ok``: the result is exactly the success code. A missing result is a failure.
    - ``fee``: what a notification charged or a send ordered; ``money``: the fee if ``ok``, else 0.
    - ``request_second``, ``notify_second`` and ``duration_ms``, the time elapsed between them.
    - ``day``, ``hour`` and ``minute`` of the request.
    """
    return _cast_and_validate(parse_fields(lines, text), None)


def rejected(classified: DataFrame) -> DataFrame:
    """Return the classified lines that failed validation."""
    return classified.filter("reason IS NOT NULL")


def notifications(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Classify ``lines`` and return the valid recharge notifications. Duplicates are kept."""
    return _parse_valid_events(lines, text, NOTIFY)


def sends(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Classify ``lines`` and return the valid send requests. Duplicates are kept."""
    return _parse_valid_events(lines, text, SEND)


def sends_and_notifications(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Classify ``lines`` and return the valid sends and notifications in a single pass."""
    return _parse_valid_events(lines, text, SEND, NOTIFY)


def filter_valid_events(parsed_lines: DataFrame, *kinds: str) -> DataFrame:
    """Return the valid events of the given kinds from rows with the ``parse_fields`` columns."""
    known_kind = kinds[0] if len(kinds) == 1 else None
    return _cast_and_validate(
        parsed_lines.filter(_has_kind(*kinds)), known_kind
    ).filter("reason IS NULL")


def _parse_valid_events(lines: DataFrame, text: str, *kinds: str) -> DataFrame:
    return filter_valid_events(
        parse_fields(lines.filter(_may_have_kind(text, *kinds)), text), *kinds
    )


def _field_text_sql(field: str, text: str) -> str:
    """Build the SQL expression that extracts a parsed field as a string.

    ``from_json`` converts an unquoted fee to a string via a double. That can lose precision only
    if the result has an exponent or more than four decimals, so those few values are reparsed as
    variants, which keep every digit.
    """
    value = f"parsed.{field}"
    if field not in FEE_FIELDS:
        return value
    needs_reparse = f"contains({value}, 'E') OR instr({value}, '.') BETWEEN 1 AND length({value}) - 5"
    reparsed_value = f"try_variant_get(try_parse_json({text}), '$.{field}', 'string')"
    return f"coalesce(IF({needs_reparse}, {reparsed_value}, NULL), {value})"


def _cast_and_validate(parsed_lines: DataFrame, known_kind: str | None) -> DataFrame:
    return parsed_lines.select(*_typed_columns(known_kind)).select(
        *_validation_and_derived_columns()
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator to block predicate pushdown.

    The optimizer inlines a plain column into every filter it pushes down, so each line would be
    parsed and cast several times. Filters on a generator's output cannot be pushed down.
    """
    return explode(array(value))


# Every job and every micro-batch uses the expressions below, and building one takes hundreds of
# calls into the JVM, so each is built once per process.


@cache
def _parse_json(text: str) -> Column:
    return _evaluate_once(from_json(text, LOG_SCHEMA, _JSON_OPTIONS)).alias("parsed")


@cache
def _has_kind(*kinds: str) -> Column:
    return get_event_kind(col("service_name")).isin(*kinds)


@cache
def _may_have_kind(text: str, *kinds: str) -> Column:
    """Build a prefilter that drops lines whose leading service name has the wrong first letter.

    JSON parsing dominates the cost of every metric, and gateways normally write the service name
    first, so this skips parsing for most lines of other kinds. Lines with any other layout, or
    with a name that starts with an escape sequence, are still parsed.
    """
    line = col(text)
    initials = "".join(SERVICE_NAMES[kind][0] for kind in kinds)
    may_match = ~line.startswith(_SERVICE_NAME_PREFIX)
    for first_char in initials.lower() + initials.upper() + "\\":
        may_match |= line.startswith(_SERVICE_NAME_PREFIX + first_char)
    return may_match


@cache
def _typed_columns(known_kind: str | None) -> tuple[Column, ...]:
    """Build the typed columns. A ``known_kind`` lets the optimizer prune casts for other kinds."""
    kind = lit(known_kind) if known_kind else get_event_kind(col("service_name"))
    fee = when(kind == SEND, amount(col("should_fee"))).otherwise(
        amount(col("charge_fee"))
    )
    return (
        col("*"),
        kind.alias("kind"),
        col("result_code").eqNullSafe(SUCCESS_CODE).alias("ok"),
        fee.alias("fee"),
        epoch_seconds("request_id").alias("request_second"),
        epoch_seconds("receive_notify_time").alias("notify_second"),
    )


@cache
def _validation_and_derived_columns() -> tuple[Column, ...]:
    needs_fee = is_send() | (is_notification() & col("ok"))
    reason = (
        when(~col("is_object"), BAD_JSON)
        .when((col("kind") != OTHER) & isnull("request_second"), BAD_REQUEST_TIME)
        .when(is_notification() & isnull("notify_second"), BAD_NOTIFY_TIME)
        .when(needs_fee & isnull("fee"), BAD_FEE)
    )
    return (
        col("*"),
        _evaluate_once(reason).alias("reason"),
        when(col("ok"), col("fee")).otherwise(0).alias("money"),
        ((col("notify_second") - col("request_second")) * 1000).alias("duration_ms"),
        day_of("request_id"),
        hour_of("request_id"),
        minute_of("request_id"),
    )
