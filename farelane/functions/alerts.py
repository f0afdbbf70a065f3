"""Ride alert conditions, severity levels and chat message formatting."""

from __future__ import annotations

from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    split,
    struct,
    substring,
    to_json,
    transform,
    trim,
    when,
)

from farelane.functions.numbers import plain_decimal
from farelane.functions.quality import trigger_contains
from farelane.functions.times import format_time

HIGH_SURGE_THRESHOLD = 2.0


class Severity(NamedTuple):
    """A severity level's trigger keyword and its display color and title."""

    keyword: str | None
    color: int
    title: str


# Alert severities in priority order, with the color and title shown in the chat channel.
# The last entry has no keyword because it is the fallback for high surge.
SEVERITIES = (
    Severity("FREEZE", 3447003, "❄️ WEATHER ALERT: FREEZING"),
    Severity("STORM", 15105570, "⛈️ WEATHER ALERT: STORM"),
    Severity("DQ", 16776960, "🚫 DATA QUALITY ISSUE"),
    Severity(None, 15158332, "🚨 HIGH SURGE DETECTED"),
)

# Chat message templates, and headings for those rendered as embed fields.
MESSAGE_TEMPLATES = {
    "description": "**Trigger:** `{alert_trigger}`",
    "route": "`{source}` ➝ `{destination}`\n({distance} miles)",
    "trip_info": "**Car:** {cab_type} ({name})\n**Surge:** `{surge}` 📈",
    "environment": "**Temp:** {temperature}°F\n**Precip:** {precip_intensity}",
    "footer": "📅 {event_time} | ID: {id}",
}
FIELD_HEADINGS = {
    "route": "📍 Route",
    "trip_info": "🚘 Trip Info",
    "environment": "🌡️ Environment",
}
DISPLAY_ID_LENGTH = 8

# Keywords that map a trigger tag to a group. The first matching group takes precedence.
TAG_GROUPS = {
    "data_quality": ("DQ",),
    "weather": ("STORM", "FREEZE", "WEATHER"),
    "business": ("RUSH HOUR", "HOT ZONE", "LONG"),
}


def is_high_surge() -> Column:
    """Return whether the surge meets the alert threshold, or null if the surge is null."""
    return col("surge_multiplier") >= HIGH_SURGE_THRESHOLD


def alert_priority() -> Column:
    """Return the 1-based index of the first match in `SEVERITIES`, or null if none match."""
    matches = [
        trigger_contains(level.keyword) if level.keyword else is_high_surge()
        for level in SEVERITIES
    ]
    ranks = [when(match, rank) for rank, match in enumerate(matches, start=1)]
    return coalesce(*ranks).cast("long")


def is_alerting() -> Column:
    """Return whether the ride triggers an alert. Never null."""
    return alert_priority().isNotNull()


def severity_columns(priority: Column) -> dict[str, Column]:
    """Look up the `color` and `title` for an `alert_priority`."""
    index = priority.cast("int") - 1
    return {
        "color": get(lit([level.color for level in SEVERITIES]), index).cast("long"),
        "title": get(lit([level.title for level in SEVERITIES]), index),
    }


def render_messages() -> dict[str, Column]:
    """Render `MESSAGE_TEMPLATES` from a ride's columns. The results are never null."""
    string_cols = ("alert_trigger", "source", "destination", "cab_type", "name")
    numeric_cols = ("distance", "temperature", "precip_intensity")
    formatted = {
        "event_time": format_time(col("event_time")),
        **{name: col(name) for name in string_cols},
        **{name: plain_decimal(col(name)) for name in numeric_cols},
    }
    surge = concat(lit("x"), plain_decimal(col("surge_multiplier")))
    values = {name: coalesce(text, lit("None")) for name, text in formatted.items()}
    values["surge"] = coalesce(surge, lit("Unknown"))
    values["id"] = coalesce(substring("ride_id", 1, DISPLAY_ID_LENGTH), lit("N/A"))
    return {
        name: _render_template(template, values)
        for name, template in MESSAGE_TEMPLATES.items()
    }


def _render_template(template: str, values: dict[str, Column]) -> Column:
    parts = []
    for literal_text, placeholder, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if placeholder:
            parts.append(values[placeholder])
    return concat(*parts)


def build_webhook_payload() -> Column:
    """Build the JSON webhook payload for a row of the alerts table."""
    messages = render_messages()
    fields = [
        struct(
            lit(heading).alias("name"),
            messages[key].alias("value"),
            lit(key != "route").alias("inline"),
        )
        for key, heading in FIELD_HEADINGS.items()
    ]
    embed = struct(
        "title",
        messages["description"].alias("description"),
        "color",
        array(*fields).alias("fields"),
        struct(messages["footer"].alias("text")).alias("footer"),
    )
    return to_json(struct(array(embed).alias("embeds")))


def parse_trigger_tags(trigger: Column) -> Column:
    """Split a comma-separated trigger string into distinct, non-empty tags."""
    tags = transform(split(trigger, ","), lambda tag: trim(tag))
    return array_remove(array_distinct(tags), "")


def tag_group(tag: Column) -> Column:
    """Return the `TAG_GROUPS` key for a tag, or 'other' if no group matches."""
    matches = [
        when(tag.contains(keyword), group)
        for group, keywords in TAG_GROUPS.items()
        for keyword in keywords
    ]
    return coalesce(*matches, lit("other"))
