import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from farelane.llm import packing, word_tokenizer
from farelane.llm.packing import (
    OpenWindows,
    Piece,
    assemble_sequences,
    pack_documents,
    pack_online,
)
from farelane.llm.queries import packed_pieces, resolve_tokenizer_path
from farelane.llm.word_tokenizer import WordTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    edge_case_rows,
    get_physical_plan,
    random_text,
    count_row_occurrences,
)
from tests.support import read_table


def encode_texts(path, texts):
    texts = [text or "" for text in texts]
    encoded = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encoded]


def make_pieces(sizes):
    return [
        Piece(doc_id, size, 0, np.zeros(size, "<u4"))
        for doc_id, size in enumerate(sizes)
    ]


def sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_best_level_minimizes_sum_of_squares():
    def sum_of_squares_after(level, size):
        counts = windows.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return int((counts[1:-1] ** 2).sum())

    windows = OpenWindows(20)
    for piece in make_pieces(random.Random(0).choices(range(1, 21), k=2000)):
        size = len(piece.ids)
        levels = [
            level for level in range(21 - size) if not level or windows.counts[level]
        ]
        best = min(
            levels, key=lambda level: (sum_of_squares_after(level, size), -level)
        )
        assert windows.best_level(size) == best
        windows.place(piece)


def test_best_fit_adversarial_sizes_pack_tightly_without_splitting():
    sizes = random.Random(0).choices([2, 3], k=6000)
    windows = list(pack_online(make_pieces(sizes), window=9, min_cut=9))
    assert sum(map(len, windows)) == len(sizes)
    assert len(windows) < 1.01 * sum(sizes) / 9


def test_unfillable_windows_are_flushed_at_open_token_limit(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN_TOKENS", 5000)
    pending_pieces = iter(make_pieces([60] * 1000))
    windows = pack_online(pending_pieces, window=100, min_cut=4)
    first = next(windows)
    assert pending_pieces.__length_hint__() > 900
    levels = [sum(len(piece.ids) for piece in window) for window in [first, *windows]]
    assert sum(levels) == 60_000 and max(levels) == 100 and len(levels) < 625


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_huggingface_tokenizers(monkeypatch, name):
    monkeypatch.setattr(word_tokenizer, "LOT_BYTES", 500)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        random_text(3000),
        "it 's\x1cA\x85b \N{COMBINING ACUTE ACCENT}x",
    ]
    texts += ["a `quoted` word, ` and ``", "z" * 40_000]
    alphabet = [*map(chr, range(0x180)), *"aeinst .,!'" * 30]
    texts += [
        "".join(random.Random(seed).choices(alphabet, k=200)) for seed in range(500)
    ]
    tokenizer = WordTokenizer(resolve_tokenizer_path(name))
    assert tokenizer.goes_by_word == name.startswith("word")
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_lists().to_pylist() == encode_texts(
        resolve_tokenizer_path(name), texts
    )


def test_each_token_of_edge_case_rows_is_packed_exactly_once(
    spark, word_tokenizer_path
):
    rows = edge_case_rows()
    docs = make_corpus(spark, rows)
    packed = pack_documents(docs, word_tokenizer_path, end_id=1, window=256, min_cut=1)
    pieces = packed.collect()
    actual = Counter()
    expected = Counter()
    for piece in pieces:
        indexed_tokens = enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token) for token in indexed_tokens
        )
    for (doc_id, _), ids in zip(
        rows, encode_texts(word_tokenizer_path, [text for _, text in rows])
    ):
        expected.update(
            (doc_id, len(ids) + 1, *token) for token in enumerate([*ids, 1])
        )
    assert actual == expected
    assert max(sequence_lengths(pieces)) == 256
    assert "Exchange" not in get_physical_plan(packed)
    recomputed = count_row_occurrences(packed, "doc_id", "sequence_id")
    assert recomputed == Counter((piece.doc_id, piece.sequence_id) for piece in pieces)


@pytest.mark.parametrize(("text", "length"), [("a b c", 4), ("a b c d", 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, word_tokenizer_path, text, length
):
    pieces = pack_documents(
        make_corpus(spark, [(1, text)]), word_tokenizer_path, end_id=1, window=16
    )
    (sequence,) = assemble_sequences(pieces, window=16, pad_id=7).collect()
    (ids,) = encode_texts(word_tokenizer_path, [text])
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [*ids, 1, *[7] * 16][:length]


def test_empty_input_returns_no_rows(spark, word_tokenizer_path):
    assert (
        pack_documents(make_corpus(spark, []), word_tokenizer_path, end_id=1).count()
        == 0
    )


def test_report_covers_all_sample_tokens_with_low_padding(
    spark, sample_dir, word_tokenizer_path
):
    docs = read_table(sample_dir, "documents")
    encoded = encode_texts(word_tokenizer_path, [row["text"] for row in docs])
    ids = {
        row["doc_id"]: np.array([*tokens, 1], "<u4")
        for row, tokens in zip(docs, encoded)
    }
    pieces = packed_pieces(spark, sample_dir).orderBy("start").collect()
    covered = defaultdict(int)
    for piece in pieces:
        assert piece.start == covered[piece.doc_id]
        covered[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : covered[piece.doc_id]]
        )
    assert covered == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048
