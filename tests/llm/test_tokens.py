"""Check encoding, decoding and token counts against the SentencePiece library."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm import piece_coding, piece_model
from farelane.llm.piece_model import PieceModel
from farelane.llm.queries import document_token_counts, piece_round_trips
from farelane.llm.ragged import RaggedArray
from farelane.llm.token_counts import count_tokens
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    get_physical_plan,
    random_text,
    count_row_occurrences,
)
from tests.support import read_table

TEXTS_WITHOUT_BOUNDARIES = [
    " " * 5000,
    "a" * 3001,
    "-" * 777 + " " * 300 + "." * 500,
    "".join(random.Random(0).choices("acgt", k=4000)),
    random_text(200) + "=" * 2000 + random_text(200),
]


@pytest.fixture(scope="module")
def model(piece_model_path):
    return PieceModel(piece_model_path)


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\n\rthea.-é漢🙂")))
def test_encode_matches_sentencepiece(model, texts):
    encoded = model.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert encoded == [model.library.encode(text) for text in texts]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.integers(0, 31_999) | st.sampled_from([0, 1, 35, 133, 175, 229, 259])
        )
    )
)
def test_decode_matches_sentencepiece(model, id_lists):
    id_lists = [
        *id_lists,
        [229, 133, 1, 175],
        [1, 264],
        [1, 2, 259, 264],
        [28705, 264],
        [35, 264],
    ]
    decoded = model.decode(
        RaggedArray.of_lists(pa.array(id_lists, pa.list_(pa.int32())))
    ).to_pylist()
    assert decoded == [model.library.decode(ids) if ids else "" for ids in id_lists]


def test_encodes_long_words_and_texts_spanning_multiple_batches(model, monkeypatch):
    monkeypatch.setattr(piece_model, "LOT_BYTES", 100)
    texts = [
        *TEXTS_WITHOUT_BOUNDARIES,
        random_text(500).replace("a ", "a▁  "),
        "",
        "end",
    ]
    assert model.encode(pa.array(texts)).to_lists().to_pylist() == model.library.encode(
        texts
    )


def test_decode_rejects_out_of_range_ids(model):
    with pytest.raises(ValueError, match="between 0 and"):
        model.decode(RaggedArray.of_lists(pa.array([[-1]])))


def test_edge_case_rows_round_trip_without_shuffle(spark, model, piece_model_path):
    rows, reference = edge_case_rows(), model.library
    encoded = piece_coding.encode(make_corpus(spark, rows), piece_model_path)
    decoded = piece_coding.decode(encoded, piece_model_path)
    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in decoded.collect()
    ) == Counter(
        (doc_id, tuple(ids), reference.decode(ids) if ids else "")
        for doc_id, ids in expected
    )
    assert "Exchange" not in get_physical_plan(decoded)


def test_null_ids_decode_to_empty_string(spark, piece_model_path):
    df = spark.sql(
        "SELECT cast(NULL AS array<int>) AS ids UNION ALL SELECT array(NULL, 264)"
    )
    assert count_row_occurrences(
        piece_coding.decode(df, piece_model_path), "decoded"
    ) == Counter([("",), ("a",)])


@pytest.mark.parametrize(
    ("chunk_bytes", "overlap_bytes"), [(2**15, 64), (101, 7), (9, 1)]
)
def test_token_counts_are_independent_of_chunking(
    spark, model, piece_model_path, chunk_bytes, overlap_bytes
):
    texts = [*TEXTS_WITHOUT_BOUNDARIES, "é🙂" * 400, "ab " * 101, "a" * 70_000]
    rows = [*edge_case_rows(), *enumerate(texts, 50)]
    rows = [row for row in rows if len(row[1] or "") < 1000 * chunk_bytes]
    counts = count_tokens(
        make_corpus(spark, rows), piece_model_path, chunk_bytes, overlap_bytes
    )
    assert count_row_occurrences(counts) == Counter(
        (doc_id, len((text or "").encode()), len(model.library.encode(text or "")))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("operator", [piece_coding.encode, count_tokens])
def test_empty_input_returns_no_rows(spark, piece_model_path, operator):
    assert operator(make_corpus(spark, []), piece_model_path).collect() == []


def test_reports_match_sentencepiece(spark, sample_dir, model):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    counts, round_trips = Counter(), Counter()
    for row in read_table(sample_dir, "documents"):
        ids = model.library.encode(row["text"])
        serialized_ids = ",".join(map(str, ids))
        decoded = model.library.decode(ids)
        counts[row["doc_id"], len(row["text"].encode()), len(ids), len(ids) > 4096] += 1
        round_trips[
            row["doc_id"], len(ids), sha256_hex(serialized_ids), sha256_hex(decoded)
        ] += 1
    assert count_row_occurrences(document_token_counts(spark, sample_dir)) == counts
    assert count_row_occurrences(piece_round_trips(spark, sample_dir)) == round_trips
