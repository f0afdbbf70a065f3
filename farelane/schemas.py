"""Schemas for the input tables and the tables written by the jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
WHOLE = LongType()
TIME = TimestampType()
BOOLEAN = BooleanType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns` as nullable fields."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# A ride event as sent by the producer. It has no price.
RIDE_SCHEMA = build_schema(
    ride_id=TEXT,
    event_time=TIME,
    source=TEXT,
    destination=TEXT,
    cab_type=TEXT,
    name=TEXT,
    distance=NUMBER,
    surge_multiplier=NUMBER,
    temperature=NUMBER,
    precip_intensity=NUMBER,
    alert_trigger=TEXT,
)
LIVE_RIDES_SCHEMA = build_schema(RIDE_SCHEMA, stored_at=TIME)
RIDE_HISTORY_SCHEMA = build_schema(
    id=TEXT,
    event_time=TIME,
    cab_type=TEXT,
    name=TEXT,
    price=NUMBER,
    distance=NUMBER,
    surge_multiplier=NUMBER,
    source=TEXT,
    destination=TEXT,
    temperature=NUMBER,
    precip_intensity=NUMBER,
)
RIDE_MESSAGES_SCHEMA = build_schema(message_id=WHOLE, publish_time=TIME, body=TEXT)
HISTORY_LINES_SCHEMA = build_schema(line_id=WHOLE, file_name=TEXT, line=TEXT)
LOCATIONS_SCHEMA = build_schema(
    location_name=TEXT, lat=NUMBER, lon=NUMBER, demand_level=TEXT
)
CAR_CLASSES_SCHEMA = build_schema(name=TEXT, cab_type=TEXT, service_tier=TEXT)
EMBEDDINGS_SCHEMA = build_schema(
    vec_id=WHOLE, embedding=ArrayType(FloatType()), label=IntegerType()
)

INPUT_SCHEMAS = {
    "live_rides": LIVE_RIDES_SCHEMA,
    "ride_history": RIDE_HISTORY_SCHEMA,
    "ride_messages": RIDE_MESSAGES_SCHEMA,
    "history_lines": HISTORY_LINES_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "car_classes": CAR_CLASSES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}

ZONED_LOCATIONS_SCHEMA = build_schema(
    location_name=TEXT, lat=NUMBER, lon=NUMBER, cluster_id=WHOLE
)
PRICE_RULES_SCHEMA = build_schema(
    name=TEXT, rate_per_mile=NUMBER, base_fare=NUMBER, rides=WHOLE
)
