"""Whole texts as tokens, with each distinct word encoded once per Python worker.

Tokenizers that drop white space encode every white-space-delimited word on
its own, so white space is a safe place to split a text: the tokens of the
text are those of its words in order.  ``WordEncoder`` uses this to encode
only words it has not met before, in batches bounded by their size, and to
walk long texts in pieces.  A tokenizer that keeps white space gets whole
texts instead.
"""

from __future__ import annotations

import array
import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator

#: Characters of text whose words are held as Python objects at one time.
PIECE_CHARS = 1 << 20
#: Characters of unseen words sent to the tokenizer in one call.
BATCH_CHARS = 1 << 18
#: Words remembered by a worker before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 700_000

#: Python's str.split also cuts at these control characters, a tokenizer does not.
_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")
_SPACE = re.compile(r"[ \t\n\r\f\v]+")
#: Punctuation that a tokenizer separates from a letter or digit before it.
_TRAILING = ".,;:!?"


def pieces(text: str, limit: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``limit`` characters, cut before white space."""
    start = 0
    while len(text) - start > limit:
        gap = _SPACE.search(text, start + limit)
        if gap is None:
            break
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:] if start else text


def words(text: str) -> list[str]:
    """The white-space-delimited words of ``text``."""
    if any(c in text for c in _CONTROLS):
        return [w for w in _SPACE.split(text) if w]
    return text.split()


def batches(texts: Iterable[str], limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Lists of texts of about ``limit`` characters each."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class WordEncoder:
    """Adds up a value of each word's tokens: their number or their ids.

    ``value`` turns a list of token ids into something that ``+`` joins.
    Special tokens are not added; their strings inside a text are handled as
    the tokenizer's file says.
    """

    def __init__(self, path: str, value: Callable):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.value = value
        self.empty = value([])
        self.seen: dict[str, object] = {}
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = (self._ids("a b.\n c") == sum(map(self._ids, ("a", "b", ".", "c")), [])
                        and not any(_SPACE.search(t) for t in added))
        # Plain words that the tokenizer neither changes nor cuts go straight to its model.
        letters = "abcdefghijklmnopqrstuvwxyz"
        steps = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.plain = (all(steps) and not any(t.isalpha() for t in added)
                      and steps[0].normalize_str(letters) == letters
                      and [w for w, _ in steps[1].pre_tokenize_str(letters)] == [letters])
        self.cut_trailing = not any(c in t for t in added for c in _TRAILING)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, unseen: set[str]) -> None:
        whole, cut = set(), []
        for word in unseen:
            core = word.rstrip(_TRAILING) if self.cut_trailing else word
            if core != word and core and core[-1].isalnum():
                tail = word[len(core):]
                cut.append((word, core, tail))
                whole.update((core, tail))
            else:
                whole.add(word)
        whole = {w for w in whole if w not in self.seen}
        if self.plain:
            tokenize = self.tokenizer.model.tokenize
            for word in [w for w in whole if w.isascii() and w.isalpha() and w.islower()]:
                self.seen[word] = self.value([t.id for t in tokenize(word)])
                whole.remove(word)
        for batch in batches(whole):
            found = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self.seen.update(zip(batch, (self.value(e.ids) for e in found)))
        for word, core, tail in cut:
            self.seen[word] = self.seen[core] + self.seen[tail]

    def values(self, text: str) -> Iterator:
        """The values of the text's tokens, part by part and in order."""
        if not self.by_word:
            yield self.value(self._ids(text))
            return
        for piece in pieces(text):
            found = words(piece)
            unseen = {w for w in set(found) if w not in self.seen}
            if unseen:
                if len(self.seen) + len(unseen) > REMEMBERED_WORDS:
                    self.seen.clear()
                    unseen = set(found)
                self._learn(unseen)
            yield from map(self.seen.__getitem__, found)


def _id_bytes(ids: list[int]) -> bytes:
    out = array.array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


_encoders: dict[tuple[str, str], WordEncoder] = {}


def _encoder(path: str, kind: str) -> WordEncoder:
    """One encoder per worker process and purpose, kept from task to task."""
    if (path, kind) not in _encoders:
        _encoders[path, kind] = WordEncoder(path, {"count": len, "ids": _id_bytes}[kind])
    return _encoders[path, kind]


def count_tokens(path: str) -> Callable[[str], int]:
    """A function from a text to its number of tokens."""
    encoder = _encoder(path, "count")
    return lambda text: sum(encoder.values(text))


def token_ids(path: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian 32-bit integers."""
    encoder = _encoder(path, "ids")
    return lambda text: b"".join(encoder.values(text))
