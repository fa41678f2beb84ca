"""Groups spelling variants: each word points to a frequent word that differs from it by one letter.

Words are runs of ``A-Z``, ``a-z`` and ``\\u00C0-\\u00FF``, with A-Z in lower case.  Two words are near if one
inserted, deleted or replaced code point turns one into the other.

Near words meet by chunks.  The shorter word of a pair gives two chunks, its halves; the edit leaves
one of them as it is.  The longer word gives grams of that length, at the places where such a chunk can
stand: where it stood, or one further.  Half a word is shared by very many words, so the half that holds
the edit is halved again, and so on, and the key is all that stays the same.  Words that agree in a
key are few then, however large the vocabulary is, and each pair is verified.

Null texts have no words.  Repeated rows count as often as they occur.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored

#: Words that a task counts before it hands its counts on.
TABLE_WORDS = 300_000
#: Halving three times leaves pieces of an eighth of a word.
PIECES = 8
# Bytes that begin or continue letters stay, A-Z becomes a-z, all else becomes a space.
_LETTERS = bytes(k + 32 if 65 <= k <= 90 else k if 97 <= k <= 122 or k >= 128 else 32 for k in range(256))
_OTHER_SCRIPTS = re.compile(rb"(?:[\xc2\xc4-\xf4][\x80-\xbf]+)+")  # all of UTF-8 beyond ASCII but U+00C0 to U+00FF


def letter_runs(text: str) -> list[bytes]:
    """The words of a text in order, as UTF-8."""
    data = text.encode()
    if not text.isascii():
        data = _OTHER_SCRIPTS.sub(b" ", data)
    return data.translate(_LETTERS).split()


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """Words with at least ``min_chars`` code points and ``min_count`` occurrences.  Output: word, n.

    Tasks count in tables of bounded size, so that a frequent word is shuffled once for each table.
    """

    def batch(counts: Counter[bytes]) -> pa.RecordBatch:
        long_enough = [(word, n) for word, n in counts.items() if len(word) >= min_chars]
        words = pa.array([word for word, _ in long_enough], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array([n for _, n in long_enough], pa.int64())], ["word", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for texts in batches:
            for text in texts.column(0):
                if text.is_valid:
                    counts.update(letter_runs(text.as_py()))
                if len(counts) > TABLE_WORDS:
                    yield batch(counts)
                    counts.clear()
        yield batch(counts)

    counted = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return counted.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _keys(longer: int) -> Column:
    """What stays of a word for each piece that may hold the edit; ``longer`` is 1 for the longer word of a pair.

    Pieces are placed by the length of the shorter word.
    """
    size = F.char_length("word") - longer

    def key(piece: Column) -> Column:
        start, end = F.floor(piece * size / PIECES), F.floor((piece + 1) * size / PIECES) + longer
        before, after = F.substring("word", F.lit(1), start.cast("int")), F.substring("word", end.cast("int") + 1, F.char_length("word"))
        return F.xxhash64(size, piece, before, after)

    return F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), key)


def near_words(words: DataFrame) -> DataFrame:
    """Each word of ``words`` (word, n) with each word near it.  Output: word, n, near, near_n."""
    chunks = words.select("word", "n", F.explode(_keys(0)).alias("key"))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.concat(_keys(0), _keys(1))).alias("key"))
    shorter = F.char_length("word") < F.char_length("near")
    once = shorter | ((F.char_length("word") == F.char_length("near")) & (F.col("word") < F.col("near")))
    # Spark takes the keys for as small as the table of words, and would send all of them to the driver to broadcast them.
    met = chunks.join(grams.hint("merge"), "key").where(once & (F.levenshtein("word", "near", 1) == 1))
    # A pair meets more than once where letters repeat, as in "aab" and "aaab".
    pairs = met.select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word of ``forms`` (word, form) leads to.  Output: word, root.

    Each round doubles the distance that a word has followed.  Forms grow in frequency, so there is no circle.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Every word of ``words`` (word, n), which are distinct, with its usual form.

    ``form`` is the most frequent near word (of several, the first in code-point order) if it occurs at least
    ``times`` times as often, else null; ``root`` is the last word that following forms leads to.
    Output: word, form, root, n, n_near, form_n.
    """
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    judged = stored(judged, "forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
