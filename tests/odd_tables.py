"""Synthetic input tables with deliberately malformed text and edge-case values.

The data is skewed: about a third of the rows share an ID, source or timestamp, or are exact
duplicates.
"""

import json
import math
import random
from datetime import timedelta

from farelane.sources.history_csv import STANDARD_HEADER
from tests.support import at, body_of, ride

HOT_LOCATION = "Orvane Terminal"
LOCATIONS = [
    {"location_name": name, "lat": lat, "lon": lon, "demand_level": level}
    for name, lat, lon, level in [
        (HOT_LOCATION, 33.6, -41.4, "high"),
        ("Quay", 33.6, -41.4, "medium"),
        ('The "Spindle", East', 33.6101, -41.39, "low"),
        ("Café Mile", 33.65, -41.31, "high"),
        ("Campus", 33.6512, -41.3008, "low"),
        ("Heights", 33.7, -41.45, "medium"),
        ("Gardens", 33.55, -41.35, "low"),
        ("Market", 33.52, -41.47, "low"),
        ("Cross", 33.69, -41.38, "medium"),
        ("Nobody Rides Here", 33.58, -41.29, "low"),
    ]
]
CAR_CLASSES = [
    {"name": name, "cab_type": provider, "service_tier": tier}
    for name, provider, tier in [
        ("Zev Go", "Zevrin", "everyday"),
        ("Tolmo City", "Tolmo", "everyday"),
        ("Tolmo Élite", "Tolmo", "executive"),
        ("Zev Shuttle", "Zevrin", "pooled"),
        ("Tolmo Volt", "Tolmo", "comfort"),
    ]
]

KNOWN_LOCATIONS = [location["location_name"] for location in LOCATIONS[:-1]]
LOCATION_NAMES = (
    [HOT_LOCATION] * 8
    + KNOWN_LOCATIONS
    + [None, "", "quay", "Quay ", "Cafe\u0301 Mile", "x" * 3000]
)
CAR_CLASS_NAMES = ["Zev Go"] * 4 + [
    "Tolmo City",
    "Tolmo Élite",
    "Zev Shuttle",
    "Unlisted",
    "",
    None,
]
PROVIDERS = ["Zevrin", "Zevrin", "Tolmo", "", None]
DISTANCES = [
    None,
    -1.0,
    -0.0,
    0.0,
    1e-5,
    0.02,
    0.2,
    0.21,
    0.52,
    1.0,
    2.0,
    4.0,
    5.99,
    6.0,
    8.02,
    8.03,
]
SURGES = [None, 0.0, 0.99, 1.0, 1.0, 1.25, 1.99, 2.0, 2.5, 2.51, 3.0]
TEMPERATURES = [None, -4.5, 31.9, 32.0, 32.1, 50.0]
PRECIPITATION = [None, -0.1, 0.0, 0.0, 0.0001, 0.4, 0.4]
LAGS = [-150, 0, 150, 300, 3600, 90_000]
TRIGGERS = [None] * 6 + [
    "",
    " ",
    ",",
    "dq: short",
    "🚫 DQ: MISSING DATA",
    "⚠️ DQ: SHORT",
    "DQ",
    "🛣️ LONG",
    "BELONGS",
    "STORM STARTED, FREEZE STARTED",
    "DQ: SHORT,STORM",
    "HOT ZONE, HOT ZONE ,, RUSH HOUR",
    "\tWEATHER\u00a0",
    "～",
    "😀",
    'say "hi" \\ \n{id} %s',
    "y" * 3000,
]

# Boundary cases for payload validation.
EDGE_CASE_PAYLOADS = [
    "",
    " ",
    "null",
    "12",
    '"text"',
    "[]",
    "[{}]",
    "not json",
    "{",
    "{}",
    " \t\r\n{}\n",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "{}] x",
    "{},1",
    "{}}",
    "\ufeff{}",
    "{,}",
    "{}\u00a0",
    "{'name': 'a'}",
    '{name: "a"}',
    '{"name": "a",}',
    '{"name": "a" /* note */}',
    '{"name": "tab\there"}',
    '{"name": "\\x41"}',
    '{"name": "\\u00e9\\ud83d\\ude00\\/\\"\\u0000"}',
    '{"n\\u0061me": "escaped key"}',
    '{"Name": "a"}',
    '{"tip": null}',
    '{"": 1}',
    '{"name": 1, "name": "last"}',
    '{"name": "first", "name": 1}',
    '{"name": "a", "name": null}',
    '{"b": 1, "a": {"k": 1, "k": [2]}, "b": 2, "😀": 0, "～": 0}',
    '{"tip": 1, "name": 1}',
    '{"ride_id": 5}',
    '{"ride_id": "5"}',
    '{"source": true}',
    '{"source": "true"}',
    '{"name": ["a"]}',
    '{"name": {"a": 1}}',
    '{"name": "{\\"a\\": 1}"}',
    '{"name": "  "}',
    *(
        f'{{"distance": {number}}}'
        for number in (
            "1",
            "-0",
            "100",
            "1.50",
            "2e3",
            "1E-7",
            "0.1234567890123456789",
            "9" * 50,
            "1e999",
            "NaN",
            "Infinity",
            "01",
            "+1",
            ".5",
            "5.",
            "true",
            "[]",
            "[1]",
            "{}",
            "null",
            '" 2.5 "',
            '"+.5"',
            '"5."',
            '"-1e2"',
            '""',
            '"NaN"',
            '"Infinity"',
            '"1e999"',
            '"1.5d"',
            '"0x10"',
            '"1_0"',
            '"\\t1"',
            '"1\\n"',
            '"٣"',
            '"."',
            '"1e"',
            '"1 2"',
        )
    ),
    *(
        f'{{"timestamp": {json.dumps(timestamp)}}}'
        for timestamp in (
            "2020-02-29 23:59:59",
            "0001-01-01 00:00:00",
            "9999-12-31 23:59:59",
            "",
            1549238400,
            "1582-10-10 00:00:00",
            "2019-02-29 00:00:00",
            "2019-02-04 24:00:00",
            "2019-02-04",
            "2019-02-04 23:59:60",
            "0000-01-01 00:00:00",
            "2019-2-4 1:02:03",
            "2019-02-04T00:00:00",
            "2019-02-04 00:00:00.5",
            "2019-02-04 00:00:00Z",
            "2019-02-04 00:00:00\n",
        )
    ),
    *(
        f'{{"alert_trigger": {json.dumps(trigger)}}}'
        for trigger in (
            [],
            [""],
            ["", ""],
            ["DQ", "STORM"],
            '["DQ"]',
            "[]",
            [None],
            ["a", None],
            [1],
            ["a", 1],
            [["a"]],
            [[]],
            {},
            0,
            False,
        )
    ),
    *(
        f'{{"name": {value}}}'
        for value in (
            "1e999",
            "-1e999",
            "-0",
            "1E+2",
            '"1E+2"',
            '"\\u005b1]"',
            '"\\"a"',
            '"null"',
        )
    ),
    '{},{"seal":"0"}]',
    '{"tip": 1e999, "alert_trigger": ["a"]}',
    '{"name": "\\x}',
    '{"name": "a\n}',
    '{"name": "\\x, "source": "a"}',
    '{"alert_trigger": ["\\x]}',
]
EDGE_CASE_BODIES = [
    None,
    "e30",
    "e30==",
    "e30= ",
    "e3 0=",
    "e30=\n",
    "e30 ",
    "=e30",
    "e30=e30=",
    "====",
    "%%%%",
    "e31=",
    "e30é",
    "A",
    "_-8=",
    *map(
        body_of,
        (b'{"name": "\xc9lite"}', b'{"name": "\xed\xa0\x80"}', b'{"name": "\xc0\xaf"}'),
    ),
    *map(body_of, EDGE_CASE_PAYLOADS),
]

# CSV edge cases for numeric parsing, null markers and quoting.
EDGE_CASE_NUMBERS = [
    "",
    "NA",
    '"NA"',
    " NA",
    "na",
    "#N/A N/A",
    "-1.#QNAN",
    '""',
    " 18.5 ",
    '"7"',
    "2.1e+01",
    "+.5",
    "5.",
    "-5",
    "0",
    "11f",
    "$9",
    "1e999",
    "inf",
    "0x1A",
    '"12,50"',
    "\t3",
    "٣",
]
EDGE_CASE_TEXTS = [
    "",
    "None",
    "none",
    '"null"',
    " padded ",
    '" a, ""b"" "',
    '""""',
    "back\\slash",
    "#hash",
    "é",
    '"\\"',
    "\uffff",
    "\ufeff",
    "a\tb",
    "x" * 3000,
    'mid"quote',
    '"open',
    '"a"b',
    ' "a"',
    "a,b",
]
EDGE_CASE_EPOCHS = [
    "0",
    "-0.5",
    "0.999",
    "3999999999.9",
    "4000000000",
    "1544952607890",
    "1.5449e9",
    "noon",
]


def build():
    rng = random.Random(7)
    return {
        "locations": LOCATIONS,
        "car_classes": CAR_CLASSES,
        "live_rides": _generate_live_rides(rng),
        "ride_history": _generate_history(rng),
        "ride_messages": _generate_messages(rng),
        "history_lines": _generate_history_lines(rng),
        "embeddings": _generate_embeddings(rng),
    }


def _random_event_time(rng):
    """Return a timestamp, usually near a day or rush-hour boundary, coarse enough to cause ties."""
    if rng.random() < 0.2:
        return at(days=1, hours=8)
    day = rng.choice([0, 1, 2, 4, 5, 7, 8, 11])
    hour = rng.choice([0, 6, 7, 9, 10, 17, 19, 20, 23])
    micros = rng.choice([0, 0, 0, 999_999])
    return at(
        days=day, hours=hour, seconds=rng.randrange(0, 3600, 150), microseconds=micros
    )


def _generate_live_rides(rng):
    rides = []
    for i in range(1500):
        event_time = _random_event_time(rng)
        ids = [f"r{i}"] * 4 + ["hot"] * 3 + [None, "", f"😀{i % 90}"]
        rides.append(
            {
                "ride_id": rng.choice(ids),
                "event_time": None if rng.random() < 0.03 else event_time,
                "source": rng.choice(LOCATION_NAMES),
                "destination": rng.choice(LOCATION_NAMES),
                "cab_type": rng.choice(PROVIDERS),
                "name": rng.choice(CAR_CLASS_NAMES + ["Tolmo Volt", "zev go"]),
                "distance": rng.choice(DISTANCES + [41.7, 12345678.5]),
                "surge_multiplier": rng.choice(SURGES),
                "temperature": rng.choice(TEMPERATURES),
                "precip_intensity": rng.choice(PRECIPITATION),
                "alert_trigger": rng.choice(TRIGGERS),
                "stored_at": event_time + timedelta(seconds=rng.choice(LAGS)),
            }
        )
    late_duplicates = [
        row
        | {"stored_at": row["stored_at"] + timedelta(minutes=rng.choice([0, 30, 300]))}
        for row in rng.sample(rides, 300)
    ]
    rides += late_duplicates + [ride(ride_id=None)] * 400 + [ride(ride_id="hot")] * 400
    rng.shuffle(rides)
    return rides


def _generate_history(rng):
    rides = []
    for i in range(1500):
        name = rng.choice(CAR_CLASS_NAMES)
        surge = rng.choice([None, 1.0, 1.0, 1.0, 1.25, 2.0])
        distance = 1.1
        if name != "Zev Shuttle":
            distance = rng.choice(DISTANCES + [rng.uniform(0, 9)] * 20)
        fare = 4 + len(name or "") + 2.5 * (distance or 2) * (surge or 1) + rng.random()
        event_time = at(
            days=rng.randrange(-80, -45), hours=rng.choice([0, 0, 7, 19, 23])
        )
        rides.append(
            {
                "id": rng.choice(
                    [f"h{i}"] * 4 + ["hot"] * 3 + [None, "", f"h{i % 50}"]
                ),
                "event_time": None if rng.random() < 0.03 else event_time,
                "cab_type": rng.choice(PROVIDERS),
                "name": name,
                "price": rng.choice([fare] * 30 + [round(fare, 0)] * 30 + [0.0, -5.0]),
                "distance": distance,
                "surge_multiplier": surge,
                "source": rng.choice(LOCATION_NAMES),
                "destination": rng.choice(LOCATION_NAMES),
                "temperature": rng.choice(TEMPERATURES),
                "precip_intensity": rng.choice(PRECIPITATION),
            }
        )
    duplicate = rides[0] | {
        "name": "Tolmo City",
        "price": 19.0,
        "distance": 2.0,
        "source": HOT_LOCATION,
    }
    return rides + [duplicate | {"surge_multiplier": 1.0}] * 700


def _generate_messages(rng):
    bodies = EDGE_CASE_BODIES + [body_of("not json")] * 20
    for i in range(600):
        ids = [f"m{i % 300}"] * 3 + ["hot", "busy", f"r{i}", None, ""]
        payload = {
            "ride_id": rng.choice(ids),
            "timestamp": rng.choice(
                [None] + [f"{_random_event_time(rng):%Y-%m-%d %H:%M:%S}"] * 9
            ),
            "source": rng.choice(LOCATION_NAMES),
            "name": rng.choice(CAR_CLASS_NAMES),
            "distance": rng.choice(DISTANCES + [" 1.5"]),
            "surge_multiplier": rng.choice(SURGES + ["2"]),
            "precipIntensity": rng.choice(PRECIPITATION),
            "alert_trigger": rng.choice(TRIGGERS + [[], ["HOT ZONE", "STORM STARTED"]]),
        }
        extra_fields = rng.choice([{}] * 4 + [{"tip": 1}, {"z": None, "a": []}])
        bodies.append(
            body_of(json.dumps(payload | extra_fields, ensure_ascii=rng.random() < 0.5))
        )
    ids = rng.sample(range(-5, 5000), len(bodies))
    messages = [
        {
            "message_id": message_id,
            "publish_time": _random_event_time(rng),
            "body": body,
        }
        for message_id, body in zip(ids, bodies)
    ]
    messages += rng.sample(messages, 200) + [messages[0]] * 200 + [messages[-1]] * 200
    rng.shuffle(messages)
    return messages


def _generate_history_lines(rng):
    def maybe_corrupt(edge_cases, default):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    csv_rows = []
    for i in range(900):
        distance = round(rng.uniform(0.3, 8), 2)
        name = rng.choice(["Zev Go", "Tolmo Élite"])
        epoch = str(1542326400 + rng.randrange(35 * 86400) + rng.choice([0, 0.75]))
        fields = [
            maybe_corrupt(
                EDGE_CASE_TEXTS, rng.choice([f"h{i}", f"new{i % 200}", "hot"])
            ),
            maybe_corrupt(
                EDGE_CASE_EPOCHS + EDGE_CASE_NUMBERS,
                rng.choice([epoch, epoch, "1543000000"]),
            ),
            maybe_corrupt(
                EDGE_CASE_TEXTS,
                rng.choice([HOT_LOCATION, "Quay", '"The ""Spindle"", East"']),
            ),
            maybe_corrupt(EDGE_CASE_TEXTS, "Campus"),
            "Zevrin",
            "p1",
            name,
            maybe_corrupt(EDGE_CASE_NUMBERS, str(round(len(name) * 2 + distance * 3))),
            maybe_corrupt(EDGE_CASE_NUMBERS, str(distance)),
            "1.0",
            maybe_corrupt(EDGE_CASE_NUMBERS, "40.1"),
            maybe_corrupt(EDGE_CASE_TEXTS, "Dry"),
            "0.0",
            "0.5",
            "surplus",
        ]
        csv_rows.append(",".join(fields[: maybe_corrupt([1, 7, 8, 9, 13, 15], 14)]))
    csv_rows += [
        "",
        " ",
        ",",
        '"',
        "," * 13,
        "," * 14,
        STANDARD_HEADER,
        STANDARD_HEADER + " ",
    ]
    csv_rows += rng.sample(csv_rows, 100)
    rng.shuffle(csv_rows)
    files = {"a.csv": csv_rows[:700], "A.csv": csv_rows[700:], "only header.csv": []}
    lines = [(file, line) for file in files for line in [STANDARD_HEADER, *files[file]]]
    return [
        {"line_id": i * 3, "file_name": file, "line": line}
        for i, (file, line) in enumerate(lines)
    ]


def _generate_embeddings(rng):
    labelled = [
        (label, [rng.gauss(label, 1) for _ in range(64)])
        for label in [0, 0, 1, 2, -7] * 20
    ]
    same_centroid = [
        (8, [0.5] * 64),
        (8, [0.5] * 64),
        (9, [0.25] * 64),
        (9, [0.75] * 64),
    ]
    invalid = [(None, [1.0] * 64), (3, None), (3, []), (0, [1.0] * 63), (0, [1.0] * 65)]
    invalid += [
        (1, [1.0] * 63 + [value]) for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        {"vec_id": i, "embedding": vector, "label": label}
        for i, (label, vector) in enumerate(labelled + same_centroid + invalid)
    ]
