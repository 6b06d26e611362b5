"""Word hashes of whole texts, and bounded training samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import work_dir

_BYTES = np.arange(256)
# Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = ~np.isin(_BYTES, [32, *range(9, 14)])
# Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = (_BYTES > 127) | np.array([chr(b).isalnum() and b < 128 for b in _BYTES])
# No code is 0, so that a longer word never equals a shorter one.
_EXACT = (_BYTES + 1).astype(np.uint64)
_FOLDED = _EXACT[np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None, word_bytes: np.ndarray = SPACED,
                fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word of ``text`` in order.

    ``word_bytes`` says which bytes belong to words; with ``fold_case`` A-Z
    count as a-z.  A null text has no words.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = word_bytes[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.empty(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _BASE, np.uint64))
    sums = np.add.reduceat((_FOLDED if fold_case else _EXACT)[raw[inside]] * powers[place], first)
    return mix(sums + lengths.astype(np.uint64))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; fewer words have none."""
    runs = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size if len(runs) else 0):
        runs = mix(runs * _BASE + words[k:len(runs) + k])
    return runs


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words.

    A shorter text counts as one run; a text without words has none.
    """
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that no label is learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def lowest_hashed(df: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones for the same data on every run.

    They are those with the lowest hashes.  Hashes are spread evenly, so a bound for them
    leaves few more rows than wanted to sort, however many partitions there are.
    """
    hashed = F.xxhash64(*df.columns)
    share = min(1.0, (2 * rows + 1000) / max(df.count(), 1))
    bound = min(int(2 ** 64 * share) - 2 ** 63, 2 ** 63 - 1)
    return df.where(hashed <= bound).orderBy(hashed, *df.columns).limit(rows)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared working folder and read back.

    It cuts the lineage, survives lost executors, and lets Spark see the real
    size of a small table before it plans a join with it.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, sorted by ``key``, cut anew so that equal keys stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        first = pc.index(batch[key], batch[key][-1]).as_py()
        if held and (first or held[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch.slice(0, first)])
            held = []
        elif first:
            yield batch.slice(0, first)
        held.append(batch.slice(first))
    if held:
        yield pa.concat_batches(held)
