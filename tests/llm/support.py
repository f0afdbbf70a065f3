"""Test helpers for building small synthetic text corpora."""

import random
import re
from collections import Counter

import pyarrow as pa

from farelane.operators.reuse import materialize

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words ",
    "\x00nul\x00 and \x7f",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked \N{REPLACEMENT CHARACTER} text",
    "naïve e\N{COMBINING ACUTE ACCENT} İstanbul ΟΔΟΣ ﬁne\N{NO-BREAK SPACE}day",
    "漢字かな交じり文には空白がない" * 5,
    "🙂🚕 <s></s><unk> <|endoftext|> ▁under▁ ▁▁score",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row kept rows hash content salt score spans ids start data size pivot count _salt a.b"
).split()


def random_words(count, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(word_count, seed=0):
    return " ".join(random_words(word_count, seed))


def table(spark, rows, num_partitions=3, **column_types):
    """Materialize tuples as a table with the given columns plus `CONFLICTING_COLUMN_NAMES`."""
    rows = list(rows)
    columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    for position, (name, data_type) in enumerate(column_types.items()):
        columns[name] = pa.array([row[position] for row in rows], data_type)
    return materialize(
        spark.createDataFrame(pa.table(columns)).repartition(num_partitions),
        "test-table",
    )


def make_corpus(spark, rows, num_partitions=3):
    """Build a documents DataFrame from (doc_id, text) tuples."""
    return table(spark, rows, num_partitions, doc_id=pa.int64(), text=pa.string())


def edge_case_rows(first_id=0):
    """Return `EDGE_CASE_TEXTS` rows plus a very long text, duplicate row, duplicate ID and null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, random_text(120_000, seed=99), random_text(30, seed=98)],
            first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], random_text(30, seed=97)),
        (None, random_text(30, seed=96)),
    ]


def count_row_occurrences(frame, *columns):
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, frame.select(*columns or "*").collect()))


def get_physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def runs_python(frame):
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(frame)))
