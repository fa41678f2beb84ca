"""Lines, passages and near copies against plain Python over rows made up here."""

from __future__ import annotations

import random

import numpy as np

from ledgerwatch.llm import lines, passages, simhash
from tests.llm.conftest import TEXT


def _key(line: str) -> str:
    trimmed = line.strip(" \t\n\x0b\f\r")
    return "".join(c.lower() if c.isascii() else c for c in trimmed)


def test_repeated_lines_stay_in_the_smallest_id(spark):
    rng = random.Random(1)
    pool = ["Some Line %d É" % k for k in range(12)] + [" short ", "", "SOME line 3 É", "some line 3 é"]
    docs = [(k, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 9)))) for k in rng.sample(range(1000), 60)]
    owner: dict[str, int] = {}
    for k, text in sorted(docs):
        for line in text.split("\n"):
            owner.setdefault(_key(line), k)
    want = {k: "\n".join(line for line in text.split("\n") if len(_key(line)) < 10 or owner[_key(line)] == k) for k, text in docs}
    got = lines.without_repeated_lines(spark.createDataFrame(docs, TEXT), batches=5).collect()
    assert {row.doc_id: row.text for row in got} == want


def test_lines_of_odd_rows(odd_docs):
    got = lines.without_repeated_lines(odd_docs)
    assert got.columns == odd_docs.columns
    rows = got.collect()
    assert len(rows) == 11
    by_id = {row.doc_id: row.text for row in rows if row.doc_id}
    assert by_id[7] == "short" and by_id[6].startswith("A Line") and by_id[3] is None
    assert lines.without_repeated_lines(odd_docs.where("false")).count() == 0


def test_passages_match_brute_force(spark):
    rng = random.Random(2)
    docs = [(k, " ".join(rng.choice("abc") for _ in range(rng.randint(0, 60)))) for k in range(40)]
    width, owner, want = 8, {}, {}
    for k, text in docs:
        words = text.split()
        marked = [False] * len(words)
        for a in range(len(words) - width + 1):
            if owner.setdefault(tuple(words[a : a + width]), k) < k:
                marked[a : a + width] = [True] * width
        want[k] = (" ".join(w for w, m in zip(words, marked) if not m), len(words), sum(marked))
    assert any(n for _, _, n in want.values())
    got = passages.without_repeated_passages(spark.createDataFrame(docs, TEXT).repartition(5), width=width, bucket_bytes=100).collect()
    assert {row.id: (row.text, row.n_words, row.n_removed) for row in got} == want


def test_passages_of_odd_rows(odd_docs):
    rows = passages.without_repeated_passages(odd_docs).collect()
    assert len(rows) == 11
    removed = sorted((row.id or 0, row.n_removed) for row in rows)
    assert removed[:5] == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 40)]
    assert passages.without_repeated_passages(odd_docs.where("false")).count() == 0


def test_every_pair_within_the_radius_shares_a_table():
    rng = np.random.default_rng(3)
    masks = simhash.covering_masks(3)
    assert len(masks) == 15
    for _ in range(3000):
        difference = sum(1 << int(bit) for bit in set(rng.integers(0, 64, 3)))
        assert any(difference & mask == 0 for mask in masks)


def _groups(prints: list[int]) -> dict[int, int]:
    left, groups = set(prints), {}
    while left:
        reached = [min(left)]
        left.discard(reached[0])
        for at in reached:
            near = {p for p in left if ((at ^ p) & (1 << 64) - 1).bit_count() <= 3}
            reached += near
            left -= near
        groups |= dict.fromkeys(reached, min(reached))
    return groups


def test_links_connect_what_lies_within_the_radius(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(63) for _ in range(6)]
    prints = sorted({centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 4))) for centre in centres for _ in range(60)})
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    want = _groups(prints)
    for bucket_rows in (4096, 7):  # whole buckets, and buckets cut into parts
        found = simhash.connected_components(simhash.close_links(frame, 3, bucket_rows)).collect()
        got = dict.fromkeys(prints) | {row.node: row.component for row in found}
        assert {p: got[p] if got[p] is not None else p for p in prints} == want


def test_near_copies_of_odd_rows(odd_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    groups = {row.id: row.group for row in rows if row.id is not None}
    assert len(rows) == 11 and groups[4] == groups[5] == 3 and groups[1] == 1
    kept = simhash.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert not {4, 5} & {row.doc_id for row in kept.collect()}
