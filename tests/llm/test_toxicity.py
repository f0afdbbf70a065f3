"""Tests for toxicity scoring. All insults, plain or deliberately obfuscated, are synthetic."""

import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelane.llm.characters import SPACE, advance_context, normalize_texts, to_symbols
from farelane.llm.deobfuscation import Lattice, restore
from farelane.llm.queries import toxicity_scores
from farelane.llm.ragged import to_code_points
from farelane.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    random_text,
    table,
    count_row_occurrences,
)
from tests.support import read_table

INSULTS = ["idiot", "stupid", "loser", "moron"]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "I D I O T": "idiot",
    "i.d.1.o.t": "idiot",
    "id*ot!": "idiot!",
    "stuuuupiiid": "stupid",
    "$tup!d": "stupid",
    "s t u p ! d": "stupid",
    "stu-pid": "stupid",
    "l 0 s 3 r": "loser",
    "ｌｏｓｅｒ": "loser",
    "m\N{CYRILLIC SMALL LETTER O}r\N{ZERO WIDTH SPACE}on": "moron",
    "m0000r0n": "moron",
    "stuupid": "stupid",
    "iiddiioott": "idiot",
    "lloser": "loser",
    "m - o - r - o - n": "moron",
    "i. d. 1. o. t": "idiot",
    "l  o  s  e  r": "loser",
    "s t u p i d   a   l o s e r": "stupid   a   loser",
}
DOUBLE_LETTER_WORDS = "coffee balloon committee"


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insults = [
        "" if i % 4 else rng.choice(INSULTS) + rng.choice(" !") for i in range(400)
    ]
    rows = [
        (i, f"{random_text(20, i)} {word} {random_text(20, -i - 500)}.")
        for i, word in enumerate(insults)
    ]
    rows += [(i, DOUBLE_LETTER_WORDS) for i in range(400, 440)]
    labels = [(i, int(bool(insult))) for i, insult in enumerate(insults)]
    labels += [(None, 1), (1, None), (0, 0), (9999, 1)]
    return ToxicityModel.fit(
        make_corpus(spark, rows + edge_case_rows(1000)), make_labels_df(spark, labels)
    )


def deobfuscate_texts(model, texts):
    return restore(pa.array(texts), model.characters).to_texts().to_pylist()


def test_restores_obfuscated_words_and_preserves_other_text(model):
    unchanged = ["", "in 2019, 15 of 400", "ha! je, ki.", "漢字 привет"]
    unchanged += ["1. 2. 3.", "ööber", DOUBLE_LETTER_WORDS]
    texts = [f"ba {obfuscated} ce" for obfuscated in OBFUSCATION_CASES] + unchanged
    assert (
        deobfuscate_texts(model, texts)
        == [f"ba {expected} ce" for expected in OBFUSCATION_CASES.values()] + unchanged
    )


def test_deobfuscation_is_independent_of_batching(model):
    rng = random.Random(0)
    texts = ["".join(rng.choices("id1!  .-", k=rng.randrange(12))) for _ in range(300)]
    assert deobfuscate_texts(model, texts) == [
        deobfuscate_texts(model, [text])[0] for text in texts
    ]


def test_viterbi_finds_minimum_cost_path(model):
    def language_model_cost(text):
        context, total = np.int64(0), 0.0
        for symbol in [*to_symbols(to_code_points(text)), SPACE]:
            total += float(model.characters.costs[context, symbol])
            context = advance_context(context, symbol)
        return total

    rng = random.Random(0)
    obfuscated = ["d1" + "".join(rng.choices("0o1it.$s", k=4)) for _ in range(40)]
    for word, restored in zip(obfuscated, deobfuscate_texts(model, obfuscated)):
        candidates, costs = Lattice(normalize_texts(pa.array([word])).values).arcs(
            np.arange(len(word))
        )
        arcs = [
            [arc for arc in zip(*step) if arc[1] < np.inf]
            for step in zip(candidates, costs)
        ]
        min_costs = {}
        for path in product(*arcs):
            text = "".join(
                chr(candidate) for candidate, _ in path if candidate < 0x110000
            )
            cost = sum(cost for _, cost in path) + language_model_cost(text)
            min_costs[text] = min(cost, min_costs.get(text, cost))
        assert min_costs[restored] == pytest.approx(min(min_costs.values()))


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, model):
    clean_rows = edge_case_rows()
    texts = [f"{random_text(30)} {word}" for word in OBFUSCATION_CASES] + [
        random_text(200_000) + " 1d10t"
    ]
    docs = make_corpus(spark, [*clean_rows, *enumerate(texts, 100)])
    scores = score_toxicity(docs, model).select("doc_id", "score").collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert {i for i, score in scores if score >= 0.5} == set(
        range(100, 100 + len(texts))
    )
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns and count_row_occurrences(
        filtered, "doc_id", "text"
    ) == Counter(clean_rows)


@pytest.mark.parametrize("rows", [[], [(1, "idiot"), (2, None)]])
def test_scores_are_zero_without_toxic_training_examples(spark, rows):
    docs = make_corpus(spark, rows)
    scored = score_toxicity(
        docs, ToxicityModel.fit(docs, make_labels_df(spark, [(2, 0)]))
    )
    assert [row.score for row in scored.collect()] == [0.0] * len(rows)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    # The medium sample has too few held-out toxic documents for a reliable F1 score.
    sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    report = {row.doc_id: row for row in toxicity_scores(spark, sample_dir).collect()}
    labels = read_table(sample_dir, "labels")
    held_out = [row for row in labels if report[row["doc_id"]].held_out]
    confusion = Counter(
        (row["toxic"], report[row["doc_id"]].predicted) for row in held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )

    for row in held_out:
        row["toxic"] = 1 - row["toxic"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert {
        row.doc_id: row for row in toxicity_scores(spark, str(tmp_path)).collect()
    } == report
