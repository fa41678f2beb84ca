"""Benchmark decontamination with a generalised suffix automaton over the words of all test items.

The automaton holds every run of words that occurs in an item.  A text's words stream through it, and
its state is always the longest run that ends here and occurs in some item.  Where that run is at
least ``window`` words long, the last ``window`` words are marked, together with the items that hold
them.  An item shorter than the window counts as one window of its own length.

Words are runs of ASCII letters and digits and of any character beyond ASCII, with A-Z in lower case.
Null texts have no words, and items without words never match.  Items that repeat all count.

An automaton goes to every Python worker and takes some 200 times the room of its items, so items are split
into blocks of ``BLOCK_BYTES`` of text, and what the blocks mark in a text is united.  Sets of any size give the
same answer as one automaton would.  Documents without text, repeated documents and empty tables give one row
for each row.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored
from ledgerwatch.llm.words import covered

WINDOW_WORDS = 10
BLOCK_BYTES = 1 << 20
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TABLE = bytes(k if chr(k).isalnum() or k >= 128 else 32 for k in range(256)).lower()


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TABLE).split()


class ItemAutomaton:
    """Suffix automaton of many word sequences; state 0 is the empty run."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = WINDOW_WORDS):
        self.window, self.ids = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, set] = defaultdict(set)  # items by the states of their prefixes
        shortest = window
        whole: dict[tuple[int, ...], list] = defaultdict(list)
        for item, text in items:
            words = [self.ids.setdefault(word, len(self.ids)) for word in normal_words(text)]
            if not words:
                continue
            last = 0
            for word in words:
                last = self._extend(last, word)
                ends[last].add(item)
            if len(words) < window:
                shortest = min(shortest, len(words))
                whole[tuple(words)].append(item)
        self.shortest = shortest
        # Items of a state are those of all states that link to it; longer runs come first.
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True)
        for state in order:
            if self.length[self.link[state]] >= window:
                ends[self.link[state]] |= ends[state]
        #: For each state: the state that holds its last ``window`` words.
        self.full = [0] * len(self.next)
        #: For each state: short items that it ends with, as (words, items).
        self.short: list[tuple] = [()] * len(self.next)
        own = defaultdict(tuple)
        for words, found in whole.items():
            state = 0
            for word in words:
                state = self.next[state][word]
            own[state] += ((len(words), tuple(found)),)
        for state in reversed(order):
            link = self.link[state]
            self.full[state] = self.full[link] if self.length[link] >= window else state
            self.short[state] = self.short[link] + own[state]
        self.items = {state: ends[state] for state in set(self.full) if self.length[state] >= window}

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state`` followed by ``word`` alone, cut from one for longer runs if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in an occurring window, and the items whose windows occur."""
        marked, items = np.zeros(len(words), bool), set()
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        # No window can reach over a word that no item has.
        breaks = np.concatenate([[-1], np.flatnonzero(ids < 0), [len(ids)]])
        for k in np.flatnonzero(np.diff(breaks) > self.shortest).tolist():
            begin, end = int(breaks[k]) + 1, int(breaks[k + 1])
            state, length = 0, 0
            for place, word in enumerate(ids[begin:end].tolist(), begin + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state, length = self.next[state][word], length + 1
                if length >= self.window:
                    marked[place - self.window : place] = True
                    items |= self.items[self.full[state]]
                for n, found in self.short[state]:
                    if n <= length:
                        marked[place - n : place] = True
                        items.update(found)
        return marked, items


def _parts(text: str | None, window: int, block_bytes: int) -> Iterator[str | None]:
    """An item's text, or pieces of one above ``block_bytes`` that hold all of its windows between them."""
    if len(text or "") <= block_bytes:
        yield text
        return
    words = normal_words(text)
    step = max(window, len(words) * block_bytes // len(text))
    for start in range(0, max(len(words) - window + 1, 1), step):
        yield b" ".join(words[start : start + step + window - 1]).decode()


def item_automata(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> Iterator[ItemAutomaton]:
    """The automata of a benchmark table, one for each block of items."""
    block, size = [], 0
    for item, text in items.select(id_col, F.col(text_col).cast("string")).toLocalIterator():
        for part in _parts(text, window, block_bytes):
            if block and size + len(part or "") > block_bytes:
                yield ItemAutomaton(block, window)
                block, size = [], 0
            block.append((item, part))
            size += len(part or "")
    yield ItemAutomaton(block, window)


#: (batch, row, words of its text) -> which words are marked, and the ids of the items
Matcher = Callable[[pa.RecordBatch, int, list[bytes]], tuple[np.ndarray, Iterable]]


def _matched(docs: DataFrame, text_col: str, automata: Iterator[ItemAutomaton]) -> tuple[DataFrame, Matcher]:
    """``docs``, and a function that says what matches in a row of them.

    With one block of items that is the automaton itself.  With more, all texts stream through one
    automaton after the other; each pass writes the marks of the texts that it hits, and these are united in
    two further columns.
    """
    share = docs.sparkSession.sparkContext.broadcast
    first, second = share(next(automata)), next(automata, None)
    if second is None:
        return docs, lambda batch, row, words: first.value.matches(words)
    key = "row"
    while any(name.startswith(key) for name in docs.columns):
        key += "_"
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
    hits = None
    for automaton in chain([first], map(share, chain([second], automata))):

        def mark(batches: Iterable[pa.RecordBatch], automaton: Broadcast[ItemAutomaton] = automaton) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(row.as_py(), *automaton.value.matches(normal_words(text.as_py()))) for row, text in zip(*batch.columns)]
                found = [(row, np.packbits(marked).tobytes(), sorted(map(str, items))) for row, marked, items in found if items]
                columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.int64(), pa.binary(), pa.list_(pa.string())))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "marks", "items"])

        found = stored(rows.select(key, F.col(text_col).cast("string")).mapInArrow(mark, "row long, marks binary, items array<string>"), "benchmark-marks")
        automaton.unpersist()
        hits = found if hits is None else hits.union(found)
    united = hits.groupBy(F.col("row").alias(key)).agg(F.collect_list("marks").alias(f"{key}_marks"), F.array_distinct(F.flatten(F.collect_list("items"))).alias(f"{key}_items"))
    place = len(docs.columns)

    def read(batch: pa.RecordBatch, row: int, words: list[bytes]) -> tuple[np.ndarray, Iterable]:
        marked = np.zeros(len(words), bool)
        for bits in batch.column(place)[row].as_py() or ():
            marked |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(words)).astype(bool)
        return marked, batch.column(place + 1)[row].as_py() or ()

    return rows.join(united, key, "left").drop(key), read


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row (id, n_words, n_hit, items) for each row of ``docs``; items are ids as strings, sorted."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rows, matches = _matched(rows, "text", item_automata(items, item_id_col, item_text_col, window, block_bytes))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, found = [], [], []
            for k, text in enumerate(batch.column(1)):
                words = normal_words(text.as_py())
                marked, items = matches(batch, k, words)
                n_words.append(len(words))
                n_hit.append(int(marked.sum()))
                found.append(sorted(map(str, items)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(found, pa.list_(pa.string()))], ["id", "n_words", "n_hit", "items"])

    return rows.mapInArrow(run, f"id {kind}, n_words long, n_hit long, items array<string>")


def remove_spans(text: str, marked: np.ndarray) -> str:
    """The text without its marked words and what stands between two marked neighbours."""
    data, kept, end = text.encode(), [], 0
    places = [match.span() for match in _WORD.finditer(data)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    for first, after in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(data[end : places[first][0]])
        end = places[after - 1][1]
    return b"".join([*kept, data[end:]]).decode()


def without_benchmarks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS, max_coverage: float = 0.5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the spans that match an item for ``window`` words or more.

    Rows with over ``max_coverage`` of their words in such spans are removed; all other columns and
    rows stay as they are.
    """
    rows, matches = _matched(docs, text_col, item_automata(items, item_id_col, item_text_col, window, block_bytes))
    place, names = docs.columns.index(text_col), docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = [], []
            for k, text in enumerate(batch.column(place).to_pylist()):
                marked, _ = matches(batch, k, normal_words(text))
                kept.append(not marked.sum() > max_coverage * len(marked))
                texts.append(remove_spans(text, marked) if marked.any() and kept[-1] else text)
            columns = [pa.array(texts, column.type) if k == place else column for k, column in enumerate(batch.columns[: len(names)])]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(kept, pa.bool_()))

    return rows.mapInArrow(run, docs.schema)
