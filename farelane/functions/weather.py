"""Weather classification from a ride's temperature and precipitation readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, when

FREEZING_POINT = 32

# Weather states in ascending severity, and the onset tag for each adverse state.
WEATHER_STATES = ("CLEAR", "RAINING", "FREEZING")
CLEAR, RAINING, FREEZING = range(3)
ONSET_TAGS = {RAINING: "STORM STARTED", FREEZING: "FREEZE STARTED"}


def weather_severity() -> Column:
    """Return the CLEAR, RAINING or FREEZING code, or null if the readings are inconclusive."""
    precipitation = col("precip_intensity")
    temperature = col("temperature")
    return (
        when(precipitation == 0, CLEAR)
        .when((precipitation > 0) & (temperature > FREEZING_POINT), RAINING)
        .when((precipitation > 0) & (temperature <= FREEZING_POINT), FREEZING)
    )


def weather_name(severity: Column) -> Column:
    """Map a `weather_severity` code to its state name."""
    return get(lit(list(WEATHER_STATES)), severity)


def weather() -> Column:
    """Return the ride's weather state: 'CLEAR', 'RAINING', 'FREEZING' or null."""
    return weather_name(weather_severity())


def onset_tag(prev_severity: Column, severity: Column) -> Column:
    """Return the onset tag for a severity change, or null if unchanged or now clear."""
    tag = when(severity == RAINING, ONSET_TAGS[RAINING]).when(
        severity == FREEZING, ONSET_TAGS[FREEZING]
    )
    return when(severity != prev_severity, tag)
