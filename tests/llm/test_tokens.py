"""Encoding, the range coder, token files, packing and the length histogram."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import lengths, packing, range_coder, token_files
from ledgerwatch.llm.range_coder import decode_block, encode_block
from ledgerwatch.llm.tokens import TextEncoder

TEXTS = ["", " a", "a  b\n\nc ", "\n", " \n x", "a\tb c  d", "x <|endoftext|> y", "don't\x1c  stop", "É é\n\n  z \n", "a" * 300 + " b", "12 345,6 a'll\nNew line", "plain words only"]


@pytest.fixture(scope="module")
def whole(tokenizer):
    """Ids of a text encoded as a whole, with end id 2."""
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    return lambda text: [*plain.encode(text or "", add_special_tokens=False).ids, 2]


def test_words_encode_like_whole_texts(tokenizer, whole):
    encoder = TextEncoder(tokenizer, max_words=5)  # so small that the table is emptied between calls
    for _ in range(3):
        assert [np.frombuffer(ids, "<u4").tolist() + [2] for ids in encoder.encode(TEXTS)] == list(map(whole, TEXTS))


def test_words_with_marks_and_accents_encode_like_whole_texts(tokenizer, whole):
    rng = np.random.default_rng(3)
    parts = ["ab", "The", "é", "ß", "Ÿ", "ʯ", "×", "ж", "漢", "7", ".", ",", "'", "'s", "$$", ")", "\x7f", "\n", " "]  # made-up words
    texts = ["".join(parts[k] for k in rng.choice(len(parts), 40)) for _ in range(300)] + ["".join(rng.choice(parts[:6], 5)) + end for end in (".", "),", " x;\ny", "")]
    words = [" ".join("".join(rng.choice(parts[:17], 4)) for _ in range(500))]
    found = TextEncoder(tokenizer).encode(pa.array(texts + words))
    assert [np.frombuffer(ids, "<u4").tolist() + [2] for ids in found] == list(map(whole, texts + words))


@pytest.mark.parametrize("size", [0, 1, 63, 129, 5000, 40_000])
def test_coder_round_trip(size):
    rng = np.random.default_rng(size)
    for ids in (rng.integers(0, 50_257, size), np.minimum(rng.zipf(1.3, size), 50_256), np.full(size, 50_256), np.arange(size) % 7):
        assert np.array_equal(decode_block(encode_block(ids)), ids)
    assert len(encode_block(np.arange(size) % 7)) < 40 + size


def test_coder_takes_any_ids(monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr(range_coder, "MAX_IDS", 500)
    for ids in (rng.integers(0, 2**32, 3000), rng.integers(400, 600, 3000), np.array([2**32 - 1]), np.array([500])):
        block = encode_block(ids)
        assert np.array_equal(decode_block(block), ids)
        with pytest.raises(ValueError):
            decode_block(block[:20] + bytes([block[20] ^ 1]) + block[21:])


def test_damaged_block_is_noticed():
    block = bytearray(encode_block(np.arange(3000) % 50))
    block[-9] ^= 1
    with pytest.raises(ValueError):
        decode_block(bytes(block))


def test_token_files_give_every_document_back(spark, odd_docs, tokenizer, whole, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd_docs, path, tokenizer, 2, block_ids=100)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    want = sorted(((row.doc_id, whole(row.text)) for row in odd_docs.collect()), key=lambda row: (row[0] is not None, row[0]))
    assert [row.id for row in rows] == [k for k, _ in want]
    assert sorted(bytes(row.ids) for row in rows) == sorted(np.array(ids, "<u4").tobytes() for _, ids in want)
    assert [row.start for row in rows] == np.cumsum([0, *(len(row.ids) // 4 for row in rows[:-1])]).tolist()


def test_pieces_fill_sequences_without_gaps(odd_docs, tokenizer, whole):
    rows = packing.pack_texts(odd_docs, tokenizer, 2, capacity=64).collect()
    texts = {row.doc_id: whole(row.text) for row in odd_docs.where("doc_id is not null").collect()}
    filled: dict[int, list] = {}
    for row in rows:
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
        if row.id is not None:
            assert zlib.crc32(np.array(texts[row.id][row.start : row.start + row.length], "<u4").tobytes()) == row.checksum
    for parts in filled.values():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0, *(n for _, n in parts[:-1])]).tolist() and sum(parts[-1]) <= 64
    total = sum(row.length for row in rows)
    assert total == sum(len(whole(row.text)) for row in odd_docs.collect()) and len(filled) <= total / 64 + 3


def test_packing_comes_close_to_the_least_number():
    sizes = np.random.default_rng(5).integers(1, 400, 5000)
    where, offsets = packing.pack_lengths(sizes)
    assert where.max() + 1 <= 1.01 * sizes.sum() / 1024 + 1 and offsets.min() == 0


def test_packed_sequences_hold_the_ids(odd_docs, tokenizer):
    sequences = packing.packed_sequences(odd_docs, tokenizer, 2, capacity=64).collect()
    assert all(0 < len(row.ids) <= 256 for row in sequences)


def test_histogram_answers_every_limit(spark):
    sizes = [1, 1, 5, 7, 7, 5000, 9000]
    counted = spark.createDataFrame([(n,) for n in sizes], "n_tokens long")
    rows = lengths.length_histogram(counted, limits=[5, 6, 10_000]).collect()
    assert len(rows) == 7 and lengths.length_histogram(counted.limit(0), limits=[5]).collect() == []
    for row in rows:
        assert row.n_docs == sizes.count(row.n_tokens) and row.n_longer == sum(n > row.n_tokens for n in sizes)
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in sizes) and row.total_tokens == sum(sizes)
        assert row["quantile"] == pytest.approx(1 - row.n_longer / len(sizes))
