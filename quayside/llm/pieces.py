"""Encode texts with a SentencePiece BPE model, and decode them, in linear time.

Byte-pair encoding merges the best-scored neighbours again and again.  Its
result is the only split of a text into pieces in which any two neighbours are
compatible: encoded alone, their joined text splits into the same two.  So the
last piece of every prefix is unique.  An automaton finds the pieces that end at
each character, the one compatible with the last piece before it is stored, and
the ids are read off backwards from the end.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from quayside.session import ship_package
from quayside.sources.tables import read_table

SPACE = "▁"
# ASCII letters, and the alphabets from U+00C0 up to the general punctuation.
LETTERS = "A-Za-z\u00C0-\u1FFF"
SLICE_ROWS = 256
MODEL_FILE = "piece_bpe_32k.model"


class PieceTokenizer:
    """Encoder and decoder for a BPE model with byte fallback and no normalisation."""

    #: Entries kept of each generation of words, and of pairs.
    MAX_KEPT = 300_000
    #: Stands for the piece before the first one.
    START = 2 ** 32

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.size = library.get_piece_size()
        self.names = names = [library.id_to_piece(i) for i in ids]
        self.byte_ids = {int(names[i][3:5], 16): i for i in ids if library.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i)}
        self.ids = {names[i]: i for i in ids if i not in special and not library.is_byte(i)}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        # Bytes over 127 stand as lone surrogates until a whole text is put together.
        shown = {i: bytes([b]).decode("utf-8", "surrogateescape") for b, i in self.byte_ids.items()}
        self.shown = np.array([shown.get(i, "" if i in special else names[i].replace(SPACE, " "))
                               for i in ids], object)
        self.partial = np.array([library.is_byte(i) and int(names[i][3:5], 16) > 127
                                 for i in ids])
        self.automaton = ahocorasick.Automaton()
        self.lengths = [*map(len, names)]
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        # Merges stay inside a piece, so a text can be cut where no piece goes on: before a
        # run of spaces, around a line feed, and after the last letter of a word.
        inner = re.compile(f"[^{SPACE}]{SPACE}|\n|[{LETTERS}][^{LETTERS}]")
        self.parts = re.compile(r"(?s).+" if any(map(inner.search, self.ids)) else
                                f"\n|{SPACE}*[^{LETTERS}{SPACE}\n]*[{LETTERS}]*")
        self.words: dict[str, bytes] = {}
        self.old_words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float]] | None] = {}

    def _merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """Encode a short text by its definition: best score first, then leftmost.

        Returns the pieces, and the two parts of the last merge.
        """
        parts, last = list(text), None
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts, last
            last = parts[at], parts[at + 1]
            parts[at:at + 2] = ["".join(last)]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]] | None:
        """How the first (0) or last (1) part of ``piece`` grows when it is encoded.

        Each part comes with the score of the merge that takes it up; None if
        ``piece`` never results from encoding, or if its merges do not come in
        order of score.
        """
        key = piece, side
        if key not in self.edges:
            parts, last = self._merge(piece)
            grown = [] if last is None else self._edge(last[side], side)
            self.edges[key] = None
            if len(parts) == 1 and grown is not None:
                score = self.scores.get(piece, 0.0)
                if last is None:
                    self.edges[key] = [(piece, -np.inf)]
                elif len(grown) < 2 or score < grown[-2][1]:
                    self.edges[key] = [*grown[:-1], (grown[-1][0], score), (piece, -np.inf)]
        return self.edges[key]

    def _apart(self, left: str, right: str) -> bool:
        """Whether encoding ``left + right`` gives just these two pieces."""
        ending, starting = self._edge(left, 1), self._edge(right, 0)
        if ending is None or starting is None:
            return self._merge(left + right)[0] == [left, right]
        i = j = 0
        while True:
            (a, a_next), (b, b_next) = ending[i], starting[j]
            across = self.scores.get(a + b)
            # Of equal scores the leftmost merge comes first.
            if across is not None and across > a_next and across >= b_next:
                return False
            if a_next == b_next == -np.inf:
                return True
            if a_next >= b_next:
                i += 1
            else:
                j += 1

    def _compatible(self, before: int, piece: int) -> bool:
        """Whether two pieces stay apart; with START before, whether one is a piece alone."""
        if len(self.pairs) >= self.MAX_KEPT:
            self.pairs.clear()
        right = self.names[piece]
        if before == self.START:
            fits = self._merge(right)[0] == [right]
        else:
            fits = self._apart(self.names[before] if before >= 0 else chr(-1 - before), right)
        self.pairs[before * self.size + piece] = fits
        return fits

    def _encode_part(self, text: str) -> bytes:
        """The ids of a part of a text, as the bytes of 32-bit numbers."""
        # The last piece of the prefix up to each character.  A character that ends no piece
        # stands alone, as a negative number.
        last = [-1 - ord(c) for c in text]
        found, known, size = -1, self.pairs.get, self.size
        for end, (piece, length) in self.automaton.iter(text):
            if end == found:
                continue
            before = last[end - length] if end >= length else self.START
            fits = known(before * size + piece)
            if self._compatible(before, piece) if fits is None else fits:
                last[end], found = piece, end
        ids: list[int] = []
        end = len(text) - 1
        while end >= 0:
            piece = last[end]
            if piece >= 0:
                ids.append(piece)
                end -= self.lengths[piece]
            else:
                ids += [self.byte_ids[b] for b in reversed(text[end].encode("utf-8"))]
                end -= 1
        return array("i", ids[::-1]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``, without begin or end marks; none if null or empty."""
        words, out = self.words, []
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            ids = words.get(part)
            if ids is None:
                # Words found again since the last change of generations stay.
                ids = self.old_words.get(part)
                if ids is None:
                    ids = self._encode_part(part)
                if len(words) >= self.MAX_KEPT:
                    self.old_words, self.words = words, {}
                    words = self.words
                words[part] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        text = "".join(self.shown[ids].tolist()).removeprefix(" ")
        if self.partial[ids].any():
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text


_LOADED: dict[bytes, PieceTokenizer] = {}


def _tokenizer(model: bytes) -> PieceTokenizer:
    """The tokenizer of this worker process, built once."""
    if model not in _LOADED:
        _LOADED[model] = PieceTokenizer(model)
    return _LOADED[model]


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, decoded: bool = False) -> DataFrame:
    """``docs`` with ``tokens``, the ids of the whole text, in place of ``text``.

    A null or empty text has none.  With ``decoded`` a column of that name holds
    the text that the ids stand for.  Other columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("text", "tokens", "decoded")]
    schema = StructType([docs.schema[c] for c in kept]).add("tokens", ArrayType(IntegerType()))
    if decoded:
        schema = schema.add("decoded", "string")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            # In slices, so that the ids of a whole batch never stand in memory.
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                ids = [tokenizer.encode(t) for t in part["text"].to_pylist()]
                columns = [part[c] for c in kept] + [pa.array(ids, pa.list_(pa.int32()))]
                if decoded:
                    columns.append(pa.array(map(tokenizer.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*kept, "text").mapInArrow(encode, schema)


def tokens_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return encode_texts(docs, read_model(), decoded=True).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
