"""Decode, validate and encode the ride payloads in queue messages.

A message body is one strict JSON object encoded as standard padded base64. Each key below may be
missing or null, and no other keys are allowed:

* `ride_id`, `source`, `destination`, `cab_type`, `name`: a string.
* `timestamp`: a valid UTC timestamp string in the format 'YYYY-MM-DD HH:MM:SS'.
* `distance`, `surge_multiplier`, `temperature`, `precipIntensity`: a finite number, or its string
  representation.
* `alert_trigger`: a string, or an array of strings.
"""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    base64,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    octet_length,
    replace,
    reverse,
    schema_of_variant,
    shiftleft,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    unbase64,
    when,
    xxhash64,
)

from farelane.functions.numbers import parse_decimal
from farelane.functions.times import format_time, parse_time
from farelane.operators.reuse import with_columns_evaluated_once
from farelane.schemas import NUMBER, RIDE_SCHEMA, RIDE_MESSAGES_SCHEMA, TIME

# Ride column to payload key, where the two differ.
RENAMED_KEYS = {"event_time": "timestamp", "precip_intensity": "precipIntensity"}
PAYLOAD_KEYS = {
    column: RENAMED_KEYS.get(column, column) for column in RIDE_SCHEMA.names
}
TAG_SEPARATOR = ", "

# Rejection reasons, in order of precedence.
UNDECODABLE = "undecodable"
MALFORMED_JSON = "malformed_json"
UNKNOWN_FIELD = "unknown_field"
BAD_VALUE = "bad_value"
MISSING_FIELD = "missing_field"

# Needed for deduplication, event-time processing, location lookup and pricing.
REQUIRED_COLUMNS = ("ride_id", "event_time", "source", "name")

# The JVM matches an enumerated character class several times faster than one that uses ranges.
BASE64_PATTERN = rf"\A[{ascii_letters}{digits}+/]*+={{0,2}}\z"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches text that may have been parsed from a JSON value other than a string or null.
JSON_LIKE_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?[0-9][0-9.eE+-]*+)\z)'

# A message ID holds the Kafka offset in its low bits and the partition in its high bits.
KAFKA_OFFSET_BITS = 48


def validate_messages(messages: DataFrame) -> DataFrame:
    """Validate batch or streaming messages. Malformed bodies never raise an error.

    Adds the ride columns, the rejection `reason` (null if accepted), the sorted
    `unknown_keys`, and `bad_key`, the first known key with an invalid value.
    """
    decoded = messages.withColumn("_payload", decode_body(col("body")))
    parsed = _with_payload_entries(decoded)
    raw_columns = {
        f"_{column}": _last_value(key) for column, key in PAYLOAD_KEYS.items()
    }
    typed_columns = {
        f"_typed_{column}": _typed_value(column) for column in RIDE_SCHEMA.names
    }
    typed = parsed.withColumns(raw_columns).withColumns(typed_columns)

    bad_keys = [
        when(col(f"_typed_{column}").isNull() & col(f"_{column}").isNotNull(), key)
        for column, key in PAYLOAD_KEYS.items()
    ]
    # Include the ride columns, or downstream filters would reparse the payload per reference.
    evaluated = with_columns_evaluated_once(
        typed,
        **{column: col(f"_typed_{column}") for column in RIDE_SCHEMA.names},
        unknown_keys=sort_array(
            array_except("_keys", lit(list(PAYLOAD_KEYS.values())))
        ),
        bad_key=coalesce(*bad_keys),
    )
    reason = (
        when(col("_payload").isNull(), UNDECODABLE)
        .when(col("_keys").isNull(), MALFORMED_JSON)
        .when(size("unknown_keys") > 0, UNKNOWN_FIELD)
        .when(col("bad_key").isNotNull(), BAD_VALUE)
    )
    validated = evaluated.withColumn("reason", reason)
    return validated.select(
        *messages.columns, *RIDE_SCHEMA.names, "reason", "unknown_keys", "bad_key"
    )


def is_accepted() -> Column:
    """Return a predicate for messages that passed validation."""
    return col("reason").isNull()


def missing_fields() -> Column:
    """Return the payload keys of `REQUIRED_COLUMNS` left missing, null or empty after parsing."""
    missing_keys = [
        when(coalesce(col(column).cast("string"), lit("")) == "", PAYLOAD_KEYS[column])
        for column in REQUIRED_COLUMNS
    ]
    return array_compact(array(*missing_keys))


def decode_body(body: Column) -> Column:
    """Decode a message body, returning null unless it is standard padded base64 of valid UTF-8.

    Spark's decoder alone would ignore whitespace and accept missing padding.
    """
    is_base64 = (octet_length(body) % 4 == 0) & body.rlike(BASE64_PATTERN)
    return try_validate_utf8(unbase64(when(is_base64, body)).cast("string"))


def _with_payload_entries(decoded: DataFrame) -> DataFrame:
    """Add `_keys` and `_values` as reversed string arrays; null unless the payload is one object.

    The JSON parser stops after the first value and ignores trailing text. To detect that, the
    payload is wrapped in an array with a sentinel, which must parse as the second element.
    """
    sentinel = xxhash64("_payload").cast("string")
    wrapped_payload = concat(
        lit("["), "_payload", lit(',{"seal":"'), sentinel, lit('"}]')
    )
    objects = from_json(
        wrapped_payload, "array<map<string,string>>", STRICT_JSON_OPTIONS
    )
    entries = when(get("_objects", 1)["seal"] == sentinel, get("_objects", 0))
    return decoded.withColumn("_objects", objects).withColumns(
        {"_keys": reverse(map_keys(entries)), "_values": reverse(map_values(entries))}
    )


def _last_value(key: str) -> Column:
    """Return the payload value for `key`, using the last occurrence of a duplicate key."""
    return get("_values", array_position("_keys", key).cast("int") - 1)


def _typed_value(column: str) -> Column:
    """Parse a ride column from its raw string, returning null if it is missing or invalid."""
    raw = col(f"_{column}")
    if RIDE_SCHEMA[column].dataType == NUMBER:
        return parse_decimal(raw)
    if RIDE_SCHEMA[column].dataType == TIME:
        return parse_time(raw)
    # As strings, 5 and "5" are identical. Use the slower variant parser only for ambiguous values.
    variant = try_variant_get(
        try_parse_json("_payload"), f"$.{PAYLOAD_KEYS[column]}", "variant"
    )
    json_type = when(
        raw.rlike(JSON_LIKE_PATTERN), schema_of_variant(variant)
    ).otherwise("STRING")
    value = when(json_type == "STRING", raw)
    if column != "alert_trigger":
        return value
    tags = from_json(raw, "array<string>")
    only_strings = json_type.isin("ARRAY<STRING>", "ARRAY<VOID>") & (
        array_compact(tags) == tags
    )
    return value.when(only_strings, array_join(tags, TAG_SEPARATOR))


def encode_payload() -> Column:
    """Serialize the ride columns, including nulls, to JSON that `validate_messages` accepts."""
    values = {column: col(column) for column in RIDE_SCHEMA.names}
    values["event_time"] = format_time(col("event_time"))
    ride = struct(*[values[column].alias(key) for column, key in PAYLOAD_KEYS.items()])
    return to_json(ride, {"ignoreNullFields": "false"})


def encode_body(payload: Column) -> Column:
    """Encode a payload as base64, removing the line breaks Spark adds every 76 characters."""
    return replace(base64(payload.cast("binary")), lit("\r\n"), lit(""))


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Spark Kafka source records from a single topic to queue messages."""
    partition = shiftleft(col("partition").cast("long"), KAFKA_OFFSET_BITS)
    columns = (partition + col("offset"), col("timestamp"), encode_body(col("value")))
    return records.select(*columns).toDF(*RIDE_MESSAGES_SCHEMA.names)
