"""Spelling variants against a search for all one-letter edits, over words made up here."""

from __future__ import annotations

import random

import pytest

from ledgerwatch.llm import spelling

from ..test_plans import _plan


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return near - {word}


def expected(words: dict[str, int], times: int) -> set[tuple]:
    letters = "".join(sorted(set("".join(words))))
    found = {}
    for word, n in words.items():
        near = [other for other in edits(word, letters) if other in words]
        best = min(near, key=lambda other: (-words[other], other), default=None)
        found[word] = (best if best and words[best] >= times * n else None, len(near))
    rows = set()
    for word, (form, n_near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, words[word], n_near, words.get(form)))
    return rows


@pytest.mark.parametrize("letters, longest", [("ab", 9), ("abé", 6), ("abcdefgh", 20)])
def test_variants_match_a_search_for_all_edits(spark, letters, longest):
    rng = random.Random(longest)
    words = {"".join(rng.choices(letters, k=rng.randint(1, longest))): rng.choice([1, 5, 5, 30, 200]) for _ in range(300)}
    words |= {word[:-1] + "a": 40 for word in list(words)[:100] if len(word) > 1}
    got = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(row) for row in got.collect()} == expected(words, 5)


def test_words_are_counted_over_whole_texts(spark, odd_docs, monkeypatch):
    text = "Grüße, GRÜßE! grüße3Straße\nŁódź naïve×naïve ’quoted’ " + "long " * 50_000
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "grüße")], "doc_id long, text string")
    counted = {row.word: row.n for row in spelling.count_words(docs, min_chars=1, min_count=1).collect()}
    # Only A-Z are put in lower case, and × counts as a letter.
    assert counted == {"grüße": 3, "grÜße": 1, "straße": 1, "ód": 1, "naïve×naïve": 1, "quoted": 1, "long": 50_000}
    assert {row.word for row in spelling.count_words(docs).collect()} == set()
    assert spelling.count_words(odd_docs, min_chars=4).count() == 1


def test_empty_tables_give_no_variants(spark):
    assert spelling.spelling_variants(spelling.count_words(spark.createDataFrame([], "doc_id long, text string"))).collect() == []


def test_keys_of_words_are_not_broadcast(spark, tmp_path):
    path = str(tmp_path / "words")
    spark.createDataFrame([("shorter", 5), ("shortr", 5)], "word string, n long").write.parquet(path)
    assert "Broadcast" not in _plan(spelling.near_words(spark.read.parquet(path)))
