"""Token ids of whole texts by a ``tokenizers`` vocabulary file.

A byte-level BPE file splits a text into words before merging, so the ids of a word between two
single spaces never depend on its neighbours.  Such words are encoded once for each Python worker
and then looked up, in Arrow arrays that hold each word of some texts once.  Any other kind of tokenizer file encodes each text as a whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import compress, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4
_CUT = re.compile(r"(?<=\S) (?=\S)")
_GAP = re.compile(r"\s(?:\s|\Z)")
# Letters, and perhaps other marks after them: the two parts are merged apart from each other.
_PLAIN = re.compile(r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02AF]+[!-&(-/:-@\[-`{-~]*")
_MARKS = re.compile(r"[!-&(-/:-@\[-`{-~]+")


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``max_words`` bounds the memory of the word table: a full table becomes the previous one, from
    which words that return are taken over.
    """

    def __init__(self, path: str, max_words: int = 500_000, max_word_chars: int = 64):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words, self.max_word_chars = max_words, max_word_chars
        self.words: dict[str, bytes | None] = {}
        self.previous: dict[str, bytes | None] = {}
        kind = repr(self.tokenizer.pre_tokenizer)
        self.by_word = self.tokenizer.normalizer is None and kind.startswith("ByteLevel(") and "add_prefix_space=False" in kind and "use_regex=True" in kind
        # A byte-level vocabulary writes each byte as one character.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, k in vocabulary.items():
            self.token_bytes[k] = len(token)
        self.any_plain = False
        if self.by_word:
            self._prepare_plain()

    def _prepare_plain(self) -> None:
        """Make ``plain``, which gives words to the same model without looking for places to cut them."""
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = CharDelimiterSplit(" ")
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.space = level.pre_tokenize_str(" ")[0][0]
        # The model knows each byte as one character; the spaces that separate words stay.
        self.byte_chars = np.arange(256, dtype="<u4")
        for letter in map(chr, range(0x80, 0x2B0)):
            self.byte_chars[list(letter.encode())] = list(map(ord, level.pre_tokenize_str(letter)[0][0]))
        self.any_plain = not any(_PLAIN.fullmatch("a" + token.content) for token in self.tokenizer.get_added_tokens_decoder().values())

    def _ids(self, texts: list[str], tokenizer=None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(array("I", x.ids), "<u4").tobytes() for x in found]  # numpy alone takes three times as long

    def _keep(self, keys: list[str], ids: bytes, word_ends: np.ndarray) -> None:
        """Cut the ids of many words at the bytes where the words end."""
        token_ends = np.cumsum(self.token_bytes[np.frombuffer(ids, "<u4")])
        edges = np.zeros(len(keys) + 1, np.int64)
        edges[1:] = (np.searchsorted(token_ends, word_ends) + 1) * ID_BYTES
        parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(keys), [None, pa.py_buffer(edges), pa.py_buffer(ids)])
        self.words.update(zip(keys, parts.to_numpy(zero_copy_only=False).tolist()))

    def _learn_plain(self, keys: list[str]) -> None:
        """Keys are words that ``_PLAIN`` describes; 200 at a time go to the model as one text."""
        data = np.frombuffer(" ".join([*keys, ""]).encode(), np.uint8)
        word_ends, ids, begin = np.flatnonzero(data == 32) + 1, [], 0
        for end in [*word_ends[199:-1:200].tolist(), len(data)]:
            text = self.byte_chars[data[begin : end - 1]].tobytes().decode("utf-32-le")
            text = _MARKS.sub(r" \g<0>", self.space + text.replace(" ", " " + self.space))
            ids += self._ids([text], self.plain)
            begin = end
        self._keep(keys, b"".join(ids), word_ends)

    def _learn(self, keys: set[str]) -> None:
        """Keys are words that follow a space, or a line feed and the word after it."""
        words, known = self.words, keys & self.previous.keys()
        words.update(zip(known, map(self.previous.__getitem__, known)))
        new = list(keys - known if known else keys)
        if self.any_plain:
            plain = list(map(_PLAIN.fullmatch, new))
            if any(plain):
                self._learn_plain(list(compress(new, plain)))
                new = [key for key, good in zip(new, plain) if not good]
        for k in range(0, len(new), 200):
            some = new[k : k + 200]
            texts = [key if key[:1] == "\n" else " " + key for key in some]
            joined = "".join(texts)
            if _GAP.search(joined):
                # The ids of some words depend on the white space around them.
                bodies = [text[1:] for text in texts]
                usable = [bool(body) and not body[0].isspace() and not body[-1].isspace() for body in bodies]
                words.update((key, None) for key, good in zip(some, usable) if not good)
                some, texts = list(compress(some, usable)), list(compress(texts, usable))
                joined = "".join(texts)
            # Encoding many words as one text is faster; the lengths of its tokens tell the words apart.
            ids = self._ids([joined])[0]
            self._keep(some, ids, np.cumsum(list(map(len, texts if joined.isascii() else map(str.encode, texts))), dtype=np.int64))

    def _slow(self, text: str) -> bytes:
        """For texts with runs of white space: cut only at single spaces between two words."""
        first, *rest = _CUT.split(text)
        self._learn(set(rest).difference(self.words))
        found = [self.words[key] for key in rest]
        return b"".join(self._ids([first]) + [x if x is not None else self._ids([" " + key])[0] for key, x in zip(rest, found)])

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The ids of each text, the same as from encoding it whole."""
        if not self.by_word:
            return self._ids(texts.to_pylist() if isinstance(texts, pa.Array) else texts)
        if len(self.words) > self.max_words:
            self.words, self.previous = {}, self.words
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        # A line feed is put in front, so that the first word is not taken for one after a space.
        keys = pc.split_pattern(pc.binary_replace_slice(pc.replace_substring(texts, "\n", " \n"), 0, 0, "\n"), " ")
        places = keys.flatten().dictionary_encode()
        different = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = set(filterfalse(self.words.__contains__, different))
        self._learn(new)
        ids = pa.array(list(map(self.words.__getitem__, different)), pa.large_binary()).take(places.indices)
        _, ends, data = ids.buffers()
        edges = keys.offsets.to_numpy() - keys.offsets[0].as_py()
        edges_of_texts = np.frombuffer(ends, np.int64)[edges].tolist()
        data = memoryview(data)
        found = [bytes(data[a + ID_BYTES : b]) for a, b in zip(edges_of_texts, edges_of_texts[1:])]
        if ids.null_count:
            unknown = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
            for k in np.unique(np.searchsorted(edges, unknown, "right") - 1).tolist():
                text = texts[k].as_py()
                found[k] = self._slow(text) if text else b""
        for key in [key for key in new if len(key) > self.max_word_chars]:
            self.words.pop(key, None)
        return found


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return TextEncoder(path)
