"""The filter audit against a plain count over all orders, and address verdicts, over rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from ledgerwatch.llm import filter_audit, url_filter


def failed(text: str, is_copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search(r"[#$%&*|]", text), is_copy]
    return "".join(letter for letter, fails in zip("ABCDE", checks) if fails)


def audit(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """Every document walks through every order."""
    fates = [(lang or "", failed(text or "", any((other or "") == (text or "") and k is not None and (doc_id is None or k < doc_id) for k, other, _ in docs)), *labels.get(doc_id, (0, 0))) for doc_id, text, lang in docs]
    figures: dict[tuple, list[int]] = {}
    removed: Counter[tuple[str, str]] = Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, fails, good, toxic in fates:
            gone = False
            for step, letter in enumerate(order, 1):
                row = figures.setdefault((part, order, step), [0] * 6)
                hit = letter in fails
                row[1] += hit and not gone
                row[2] += hit and gone
                row[3] += fails == letter
                row[4] += good * (hit and not gone)
                row[5] += toxic * (hit and not gone)
                removed[part, letter] += hit and not gone
                gone |= hit
                row[0] += not gone
    return {key: (*row, removed[key[0], key[1][key[2] - 1]]) for key, row in figures.items()}


def test_audit_matches_a_walk_through_all_orders(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["w{}", "W{}", "AB{}", "x{}#"]).format(rng.randint(0, span)) for _ in range(size)) for size in (0, 3, 99, 100, 130) for span in (60, 10_000)]
    texts += ["Ärger " * 100, " ".join(f"word{k}" for k in range(120)), "\n\t " + " ".join(f"wörd{k}" for k in range(5000)), None, ""]
    docs = [(k, rng.choice(texts), rng.choice(["en", "de", None, ""])) for k in range(150)]
    docs += [docs[7], docs[7], (None, texts[1], "en"), (None, None, "xx")]
    labels = {k: (rng.randint(0, 1), rng.randint(0, 1)) for k in range(0, 150, 2)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 as n", "'x' as fails", "2 as id", "3 as part")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(0, *labels[0]), (2, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(frame, marks)
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found.collect()} == audit(docs, labels)


def test_audit_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.filter_interactions(docs, spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")).collect() == []


# Sites invented for these tests.
ALLOWED, BLOCKED = ["org/", "com/fr/"], ["example.org/es/", "com/de/"]


def test_longest_rule_wins(spark):
    urls = {
        "https://a.EXAMPLE.org/es/1?x=/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://org": ("org", "", None, None),
        "http://x.com/DE/": ("x.com", "/DE/", None, None),
        "http://x.com/de/#/fr/": ("x.com", "/de/", "com/de/", "block"),
        "ftp://É.org?u=http://y.com/de/": ("É.org", "", None, None),
        "x.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(urls)] * 2, "page_id long, url string").selectExpr("*", "'x' as host", "1 as id", "2 as label")
    rows = url_filter.judge_urls(pages, ALLOWED, BLOCKED).collect()
    assert len(rows) == 2 * len(urls)
    for row in rows:
        host, path, rule, verdict = list(urls.values())[row.id]
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict == (verdict or row.verdict)


def test_verdicts_without_lessons(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, None)], "page_id long, url string")
    assert {row.verdict for row in url_filter.judge_urls(pages, ALLOWED, BLOCKED).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), ALLOWED, BLOCKED).collect() == []


def test_trees_foresee_held_out_verdicts(spark):
    rng = random.Random(5)
    rows = []
    for k in range(3000):
        bad = rng.random() < 0.4
        query = "?" + "&".join(f"p{j}={rng.randint(0, 10**9)}" for j in range(rng.randint(2, 5))) if bad else rng.choice(["", "?page=2"])
        rows.append((f"http://site{k % 50}.net/{'news' if k % 3 else 'shop'}/{k}{query}", bad, k % 4 == 0))
    host, path = url_filter.host_and_path(F.col("url"))
    urls = spark.createDataFrame(rows, "url string, bad boolean, held boolean").withColumns({"host": host, "path": path})
    classify = url_filter.url_classifier(urls.select("url", "host", "path", F.when(~F.col("held"), F.col("bad")).alias("blocked")), sample=500)
    right = classify(urls.where("held")).agg(F.avg((F.col("likely_blocked") == F.col("bad")).cast("int"))).first()[0]
    assert right > 0.95
