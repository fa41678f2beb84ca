"""Quality rules for whole texts, run as a short-circuit cascade.

Each rule rejects texts of one kind.  A task first runs every rule on the first texts that it reads,
timing each rule on its own and counting what it rejects.  It then puts the rules in order of
rejections per second, and the rest of its texts stop at the first rule that rejects them.  A text
is kept if no rule rejects it, so the verdict never depends on the order or on the sample.

A null text counts as empty.  Repeated rows are judged alike, and null ids are returned as they are.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.words import covered, window_hashes, word_hashes

REPEAT_WINDOW = 8
SAMPLE_TEXTS = 40
_BYTES = np.arange(256)
_SPACES = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_SMALL = (_BYTES >= 97) & (_BYTES <= 122)
_FURTHER_STARTS = _BYTES >= 192  # bytes that begin a code point beyond ASCII
_STARTS = (_BYTES < 128) | (_BYTES >= 192)  # bytes that begin a code point
#: Scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, and Chinese and Japanese with their marks.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\u312f\u3190-\u9fff\uf900-\ufaff\uff00-\uff9f\U00020000-\U0003ffff]+")


class MeasuredText:
    """Figures of one text, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.data = (text or "").encode()

    @cached_property
    def counts(self) -> np.ndarray:
        return np.bincount(np.frombuffer(self.data, np.uint8), minlength=256)

    @cached_property
    def hashes(self) -> np.ndarray:
        return word_hashes(self.data)

    @cached_property
    def n_words(self) -> int:
        return len(self.hashes)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return int(self.counts[_STARTS & ~_SPACES].sum())

    @cached_property
    def spaced_chars(self) -> int:
        """Code points in words, without those of scripts that put no spaces between words."""
        return self.word_chars - sum(len(run[0]) for run in _UNSPACED.finditer(self.data.decode()))

    @cached_property
    def n_symbols(self) -> int:
        return int(self.counts[_SYMBOLS].sum())

    @cached_property
    def shouts(self) -> bool:
        """Whether more than 60% of the letters, of all scripts, are capitals."""
        capitals, small, further = (int(self.counts[kind].sum()) for kind in (_CAPITALS, _SMALL, _FURTHER_STARTS))
        letters = capitals + small + further
        if further and 10 * (capitals + further) > 6 * letters:
            text = self.data.decode()
            capitals, letters = sum(map(str.isupper, text)), sum(map(str.isalpha, text))
        return 10 * capitals > 6 * letters

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_stuttered(self) -> int:
        """Words equal to the word before them."""
        return int((self.hashes[1:] == self.hashes[:-1]).sum())

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a run of eight words that the text holds twice or more."""
        windows = window_hashes(self.hashes, REPEAT_WINDOW)
        order = np.argsort(windows, kind="stable")
        same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
        if not len(same):
            return 0
        starts = np.union1d(order[same], order[same + 1])
        return int(covered(self.n_words, starts, REPEAT_WINDOW).sum())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[MeasuredText], bool]


#: The two rules that hold for every corpus.
BASE_RULES = (
    Rule("too_short", lambda t: t.n_words < 20),
    Rule("repeated_passages", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
)
#: Rules against markup debris, menus and shouting, set far from what ordinary prose reaches.
DEFAULT_RULES = BASE_RULES + (
    Rule("symbols", lambda t: 10 * t.n_symbols > 2 * t.n_words),
    Rule("capitals", lambda t: t.shouts),
    Rule("word_length", lambda t: t.word_chars < 2 * t.n_words or t.word_chars > 30 * t.n_words < t.spaced_chars),
    Rule("stutter", lambda t: 10 * t.n_stuttered > 3 * t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > t.data.count(b"\n") + 1),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Cascade:
    """The rules of one task, ordered once their costs and rejections are known."""

    def __init__(self, rules: Sequence[Rule], sample_texts: int = SAMPLE_TEXTS):
        self.rules, self.left = list(rules), sample_texts
        self.seconds, self.rejections = dict.fromkeys(self.rules, 1e-9), dict.fromkeys(self.rules, 0.5)

    def _sample(self, text: str | None) -> bool:
        kept = True
        for rule in self.rules:
            began = time.perf_counter()
            rejected = rule.rejects(MeasuredText(text))
            self.seconds[rule] += time.perf_counter() - began
            self.rejections[rule] += rejected
            kept &= not rejected
        self.left -= 1
        if not self.left:
            self.rules.sort(key=lambda rule: -self.rejections[rule] / self.seconds[rule])
        return kept

    def keeps(self, text: str | None, measured: MeasuredText | None = None) -> bool:
        if self.left > 0:
            return self._sample(text)
        measured = measured or MeasuredText(text)
        return not any(rule.rejects(measured) for rule in self.rules)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = DEFAULT_RULES, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row for each row of ``docs``: its id, the ``measures`` asked for, and ``kept``.

    Measures in the result are computed for every text; those that only rules need are computed
    only until a rule rejects the text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            found, kept = [], []
            for text in batch.column("text"):
                value = text.as_py()
                measured = MeasuredText(value)
                kept.append(cascade.keeps(value, measured))
                found.append([getattr(measured, name) for name in measures])
            columns = [pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * len(measures)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns, pa.array(kept, pa.bool_())], ["id", *measures, "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    judged = rows.mapInArrow(run, ", ".join([f"id {kind}", *(f"`{name}` long" for name in measures), "kept boolean"]))
    return judged.withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns as they are."""
    place = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            yield batch.filter(pa.array([cascade.keeps(text.as_py()) for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
