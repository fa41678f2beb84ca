"""Benchmarks, quality rules, personal data and web pages over rows made up here."""

from __future__ import annotations

import random
import re

from ledgerwatch.llm import benchmarks, main_text, personal_data, quality


def test_automaton_matches_brute_force():
    rng = random.Random(6)
    for _ in range(500):
        window, letters = rng.choice([2, 3, 4]), "abcX"[: rng.choice([2, 3, 4])]
        items = [(k, " ".join(rng.choices(letters, k=rng.randint(0, 9)))) for k in range(rng.randint(1, 5))]
        words = benchmarks.normal_words(" ".join(rng.choices(letters + "z", k=rng.randint(0, 30))))
        marked, found = [False] * len(words), set()
        for k, text in items:
            item = benchmarks.normal_words(text)
            size = min(window, len(item))
            runs = {tuple(item[a : a + size]) for a in range(len(item) - size + 1)} if item else set()
            for a in range(len(words) - size + 1):
                if tuple(words[a : a + size]) in runs:
                    marked[a : a + size] = [True] * size
                    found.add(k)
        got = benchmarks.ItemAutomaton(items, window).matches(words)
        assert (got[0].tolist(), got[1]) == (marked, found)


def test_items_in_blocks_match_as_in_one(spark, odd_docs):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdX", k=rng.choice([0, 2, 5, 40, 300]))) for _ in range(60)]
    items = spark.createDataFrame([*enumerate(texts[:20]), (3, texts[30]), (None, "b c"), (77, None)], "item_id long, text string")
    docs = spark.createDataFrame([*enumerate(texts[15:]), (1, texts[20]), (None, None)], "doc_id long, text string")
    whole, blocks = ([sorted(map(str, benchmarks.benchmark_matches(docs, items, window=4, block_bytes=size).collect())) for size in (1 << 20, 400)])
    assert whole == blocks and len(whole) == docs.count()
    cleaned = [sorted(map(str, benchmarks.without_benchmarks(table, items, window=4, block_bytes=size).collect())) for table in (docs, odd_docs.selectExpr("*", "4 as marks", "5 as items")) for size in (1 << 20, 400)]
    assert cleaned[0] == cleaned[1] and cleaned[2] == cleaned[3] and cleaned[0]
    assert benchmarks.benchmark_matches(docs.limit(0), items).collect() == []


def test_benchmark_spans_are_cut_and_copies_dropped(spark, odd_docs):
    item = " ".join(f"word{k}" for k in range(5, 20))
    items = spark.createDataFrame([(1, item), (2, None), (3, "...")], "item_id long, text string")
    cleaned = benchmarks.without_benchmarks(odd_docs, items)
    texts = {row.doc_id: row.text for row in cleaned.collect()}
    assert cleaned.columns == odd_docs.columns and len(texts) == 9
    assert texts[2].startswith("intro here word0") and "word12" not in texts[2] and "word20" in texts[2]
    assert item not in {row.text for row in benchmarks.without_benchmarks(spark.createDataFrame([(1, item)], "doc_id long, text string"), items).collect()}


def test_quality_keeps_prose_and_drops_debris(spark, odd_docs):
    prose = " ".join(f"Clean sentence number {k} goes on." for k in range(20))
    bad = ["too short", "same words again and once more here " * 9, "a### b*** c%%% d$$$ " * 9, "menu | " * 30, "SHOUTING ALL OF IT " + " ".join(f"LOUD{k}" for k in range(30)), None]
    docs = spark.createDataFrame([(0, prose), *enumerate(bad, 1)], "doc_id long, text string")
    assert [row.doc_id for row in quality.keep_good(docs).collect()] == [0]
    judged = quality.judge(docs).collect()
    assert [row.kept for row in judged] == [True] + [False] * len(bad)
    assert quality.judge(odd_docs).count() == 11 and quality.keep_good(odd_docs).columns == odd_docs.columns


def test_quality_rules_hold_for_all_scripts():
    def rejected(text: str) -> list[str]:
        return [rule.name for rule in quality.DEFAULT_RULES if rule.rejects(quality.MeasuredText(text))]

    russian = "NATO " + " ".join(f"слово{k} и ещё" for k in range(40))
    assert rejected(russian) == [] and rejected("ÉTÉ " + " ".join(f"LOUD{k} DÉJÀ" for k in range(40))) == ["capitals"]
    assert rejected(russian.upper()) == ["capitals"]
    for first in "一あกກཀကក":
        assert rejected(" ".join(chr(ord(first) + k % 40) * 45 for k in range(30))) == []
    assert rejected(" ".join(f"{k}" + "абвгд" * 9 for k in range(30))) == ["word_length"]
    assert rejected(" ".join(f"{k}中文" + "x7f3a" * 9 for k in range(30))) == ["word_length"]


def test_verdict_does_not_depend_on_the_sample():
    texts = ["word " * k + " ".join(f"w{j}" for j in range(3 * k)) for k in range(60)]
    plain = [not any(rule.rejects(quality.MeasuredText(text)) for rule in quality.DEFAULT_RULES) for text in texts]
    for size in (1, 10, 100):
        cascade = quality.Cascade(quality.DEFAULT_RULES, size)
        assert [cascade.keeps(text) for text in texts] == plain


def test_spans_match_the_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    rng = random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choices(rng.choice(["a1.@- ", "+1 (2)-.34", "a@.b"]), k=rng.randint(0, 40)))
        for kind, pattern in patterns.items():
            want = [m.span() for m in re.finditer(pattern, text) if kind == "email" or 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
            assert [(a, b) for k, a, b, _ in personal_data.find_spans(text) if k == kind] == want


def test_checksums_and_context(odd_docs):
    # Numbers made up for this test; only their checksums are valid.
    text = "card 4111 1111 1111 1111, 4111111111111112, host 10.0.0.256 or 10.0.0.25, account DE89 3704 0044 0532 0130 00, call 555-123-4567"
    found = [(kind, text[a:b]) for kind, a, b, _ in personal_data.find_spans(text)]
    assert found == [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25"), ("iban", "DE89 3704 0044 0532 0130 00"), ("national_phone", "555-123-4567")]
    assert personal_data.find_spans("555-123-4567 stands alone") == []
    assert personal_data.personal_data(odd_docs).count() == 11


def test_accounts_end_where_their_country_says():
    # Sample numbers of no real account; only their checksums are valid.
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"
    for text in (f"{german} BIC COBADEFFXXX", f"{german} EUR 250", f"AB12 {german} {british} {norwegian} NOK", f"{german} 4711", f"pay {german} Bank"):
        found = [text[a:b] for kind, a, b, _ in personal_data.find_spans(text) if kind == "iban"]
        assert found == [account for account in (german, british, norwegian) if account in text]
    assert personal_data.find_spans("DE89 3704 0044 0532 0130 01 BIC COBADEFFXXX") == []


def test_secrets_are_values_of_telling_names():
    # Keys and tokens made up for this test.
    token = "3f9a0c" + "1b7e42d8" * 4
    for text, want in {
        f'say token = "{token}" now': [token],
        f"API_KEY: Zx81{token}==\nkey={token}": [f"Zx81{token}=="],
        f"export client key={token}": [token],
        f"commit: {token}, total = {token}": [],
        "secret: onlysmalllettersandnothingelse, token = 1111111111111111111a": [],
        "password=short1": [],
    }.items():
        assert [text[a:b] for kind, a, b, _ in personal_data.find_spans(text) if kind == "secret"] == want


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(9)
    patterns = {"ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+"}

    def valid(kind: str, found: str) -> bool:
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        digits = [int(c) for c in found if c.isdigit()][::-1]
        return 12 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0

    for _ in range(4000):
        text = "".join(rng.choices(rng.choice(["12.0 ", "0123456789- ", "05 -x", "255.1"]), k=rng.randint(0, 60)))
        for kind, pattern in patterns.items():
            want = [m.span() for m in re.finditer(pattern, text) if valid(kind, m[0])]
            assert [(a, b) for k, a, b, _ in personal_data.find_spans(text) if k == kind] == want


def test_hosts_agree_on_where_articles_stand(spark):
    page = '<html><body><header>Site</header><div class="x1">{side}</div><div class="post-{k}"><h1>Title &amp; more</h1><p>{text}<p>two<br>lines</div><div id="comments">me too</div><footer>end</footer>'
    rows = [(k, "http://a.example/1", page.format(k=k, side="aside", text="long text " * 20)) for k in range(5)]
    rows += [(9, "http://a.example/2", page.format(k=9, side="a long unmarked advert " * 20, text="short")), (10, None, None), (11, "x", "<p>only&nbsp; this")]
    found = {row.id: row.text for row in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[9] == "Title & more\nshort\ntwo lines" and found[10] == "" and found[11] == "only this"
    assert found[0] == "Title & more\n" + ("long text " * 20).strip() + "\ntwo lines"


def article(html: str) -> str:
    return main_text.text_under(blocks := main_text.text_blocks(html), main_text.best_path(blocks))


def test_articles_are_whole():
    body, items = "long text " * 30, "<ul>" + "<li>one of many items</li>" * 20 + "</ul>"
    plain = body.strip()
    assert article(f"<body><div>Unmarked</div><article><header><h1>Title</h1></header><div class=body><p>{body}</div></article>") == f"Title\n{plain}"
    assert article(f"<body><div>Unmarked</div><main><h1>Title</h1><article><p>{body}</article></main>") == f"Title\n{plain}"
    assert article(f"<body><div>Unmarked</div><div class=post><div class=top><h1>Title</h1></div><div class=body><h2>Part</h2><p>{body}</div></div>") == f"Title\nPart\n{plain}"
    for tag in ("article", "div"):
        found = article(f"<body><div>Unmarked</div><{tag} class=post><h1>Title</h1><p>Before</p>{items}<p>After</p></{tag}>").split("\n")
        assert (found[:2], len(found), found[-1]) == (["Title", "Before"], 23, "After")


def test_names_do_not_leave_out_articles():
    text = ("long text " * 30).strip()
    around = "<div class=site-footer>Imprint</div><div id=comments><article class=comment><p>me too</article></div>"
    for opening in ('<div class="content with-sidebar"><article>', '<article class="post category-search">', "<div class=search><main class=modal>", "<div id=widget-1><article class=promo>"):
        assert article(f"<body>{opening}<p>{text}</p></article></main></div>{around}") == text
    assert article(f"<body><div class=modal><p>{text}</p></div><div class=comments>me too</div>") == text
    assert article(f"<body><article><p>{text}</p><div class=share-buttons>Send</div><article class=comment>me too</article></article>") == text


def test_forms_and_open_elements_keep_articles():
    text = ("long text " * 30).strip()
    both = f"{text}\n{text}"
    for page, want in {
        f"<form id=f><div>Unmarked</div><article><h1>T</h1><p>{text}</article></form>": f"T\n{text}",
        f"<form><input>Find</form><form id=page><div><h1>T</h1><p>{text}</div></form><form>Send</form>": f"T\n{text}",
        f"<article><p>{text}<form>Your mail</form></article>": text,
        f"<article><p>{text}</p><p><button>Share</p><p>{text}</p></article>": both,
        f"<article><p>{text}</p><button><div>Share</div> it</button><p>{text}</p></article>": both,
        f"<article><p>{text}</p><svg><path d=1><p>{text}</p></article>": both,
        f"<article><p>{text}</p><svg><svg><text>in</text></svg><text>out</text></svg><p>{text}</p></article>": both,
        f"<article><p>{text} if <math><mi>x</mi><annotation>x^2</annotation></math></p></article>": f"{text} if x",
    }.items():
        assert article(f"<body>{page}") == want


def test_names_of_passages_and_headers():
    text = ("long text " * 30).strip()
    assert article(f"<article><p>{text}</p><section class=search><h2>Search</h2><p>{text}</p></section><section class=search>Find</section></article>") == f"{text}\nSearch\n{text}"
    assert article(f"<article><p>{text}</p><div class=menu><a href=1>{text}</a> x</div><div class=comments>{text}</div></article>") == text
    assert article(f"<body><header>Site</header><header class=entry-header><h1>Title</h1></header><div class=entry><p>{text}</p></div>") == f"Title\n{text}"


def test_pages_may_have_any_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>one"), (1, "http://a.example/", "<p>one"), (None, None, "")], "page_id long, url string, html string")
    found = main_text.main_text(pages.selectExpr("*", "'x' as id", "'y' as host", "2 as text", "3 as path")).collect()
    assert sorted((str(row.id), row.text) for row in found) == [("1", "one"), ("1", "one"), ("None", "")]
    assert main_text.main_text(pages.limit(0)).collect() == []
