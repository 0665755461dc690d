"""Quality rules: word statistics and compression bands.

Compression bands reject text that compresses far better than prose
(repetition) or hardly at all (encoded data, noise).  The zstandard ratio of
whole documents depends on their length, so each length has its own limits;
documents that hold a chunk of fixed size are also judged by chunks, which find
a bad part that the rest of a document hides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Limits of the ratio of plain to compressed bytes for documents of at least so many bytes.
#: Short texts hardly compress, so their lower limit is 0.
BANDS = (
    # bytes, lowest ratio, highest ratio
    (0, 0.0, 2.5),
    (256, 1.1, 2.7),
    (1024, 1.4, 3.2),
    (4096, 1.5, 4.0),
    (16384, 1.6, 5.0),
    (65536, 1.6, 6.0),
)
CHUNK_BYTES = 4096
CHUNK_BAND = (1.5, 4.0)
#: Share of a document's chunks outside the chunk band from which it is rejected.
BAD_CHUNKS = 0.25

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOL = re.compile(r"[#*$%&|<>]")


def repeated_window_words(words: Sequence[str], window: int = WINDOW) -> int:
    """Words covered by runs of ``window`` words that occur twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[str, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    # The code of a run is that of its two halves, so equal codes are equal runs.
    length, code = 1, codes
    while length < window:
        step = min(length, window - length)
        pair = code[:len(code) - step] * (int(code.max()) + 1) + code[step:]
        code = np.unique(pair, return_inverse=True)[1]
        length += step
    repeated = np.bincount(code)[code] > 1
    if not repeated.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return len(lines) - len(set(lines))


def within_bands(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Compression ratio, share of chunks outside their band, and the verdict."""
    if not data:
        return 0.0, 0.0, False
    ratio = len(data) / len(compressor.compress(data))
    _, lowest, highest = next(band for band in reversed(BANDS) if len(data) >= band[0])
    # Chunks overlap by half, so that a bad part can't hide on an edge; the last one ends with the text.
    last = len(data) - CHUNK_BYTES
    chunks = [*range(0, last, CHUNK_BYTES // 2), last] if last >= 0 else []
    bad = sum(not CHUNK_BAND[0] <= CHUNK_BYTES / len(compressor.compress(data[i:i + CHUNK_BYTES]))
              <= CHUNK_BAND[1] for i in chunks)
    share = bad / len(chunks) if chunks else 0.0
    return ratio, share, lowest <= ratio <= highest and share < BAD_CHUNKS


COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, compression_ratio double, bad_chunk_share double, kept boolean")


def measure(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    words = _WORD.findall(text)
    n = len(words)
    repeats = repeated_window_words(words)
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
    ratio, share, good = within_bands(text.encode("utf-8"), compressor)
    return (n, sum(map(len, words)), len(_SYMBOL.findall(text)), repeated_lines(text), repeats,
            failed, ratio, share, good and not failed)


def quality_rules(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  keep_columns: bool = False) -> DataFrame:
    """Word statistics of every document and whether it is kept.

    A document fails the base rules with fewer than 20 words, or with over 30%
    of its words in repeated eight-word runs; others are judged by the
    compression bands.  A NULL text counts as empty and is rejected; repeated
    rows give repeated results.  With ``keep_columns`` the documents that are
    kept come back with their own columns only, whatever their names.
    One map over the scan, without a shuffle.
    """
    original = docs.schema
    if keep_columns:
        place = docs.columns.index(text_column)

        def keep(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            compressor = zstandard.ZstdCompressor(level=3)
            for batch in found:
                yield batch.filter(pa.array([measure(t.as_py() or "", compressor)[-1]
                                             for t in batch.column(place)], pa.bool_()))

        return docs.mapInArrow(keep, original)

    def rows(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in found:
            values = zip(*(measure(t.as_py() or "", compressor) for t in batch.column(1)))
            arrays = [pa.array(v) for v in values]
            if arrays:
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=names)

    id_type = original[id_column].dataType.simpleString()
    names = ["id", *(c.split()[0] for c in COLUMNS.split(", "))]
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(rows, f"id {id_type}, {COLUMNS}").withColumnRenamed("id", id_column))
