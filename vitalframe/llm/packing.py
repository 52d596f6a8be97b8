"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.ranking import gapless_rank
from vitalframe.llm.staging import staged, text_or_empty

#: Anything but ASCII and Latin letters and signs, which Python and the tokenizer
#: lower-case and classify alike; a text with such characters takes the long way.
UNUSUAL = re.compile("[^\t-\r\x20-\x7e\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-\u012f\u0131-\u017e\u2013-\u2026\u20ac]")
LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff\u0100-\u017f"
#: How lower-casing word tokenizers split a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same split of usual text in lower case; white space is dropped.
WORD = re.compile(rf"[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\s0-9{LETTERS}]+")
#: Distinct words whose ids a Python worker remembers.
REMEMBERED = 1_000_000
#: Pieces of one length that a task ranks, about; few cells would be long at scale, since most pieces are full.
RANKED = 1_000_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def splits_words(tokenizer) -> bool:
    """Whether a tokenizer lower-cases texts and splits them by ``SPLIT``."""
    steps = json.loads(tokenizer.to_str())
    normal = [n["type"] for n in (steps["normalizer"] or {}).get("normalizers", [])]
    patterns = [p.get("pattern") for p in (steps["pre_tokenizer"] or {}).get("pretokenizers", [])]
    return normal == ["NFC", "Replace", "Lowercase"] and patterns == [{"Regex": SPLIT}, None]


class WordIds(dict):
    """Ids of words as little-endian uint32 bytes.

    A tokenizer that splits texts by ``SPLIT`` encodes each word by itself, so a
    text's ids are its words' ids in a row.  Text repeats its words; remembering
    them saves most of the tokenizer's work.  Any other tokenizer gets whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.by_word = splits_words(self.tokenizer)

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def of_text(self, text: str) -> bytes:
        if not self.by_word or UNUSUAL.search(text):
            return self._encode([text])[0]
        words = WORD.findall(text.lower())
        ids = list(map(self.get, words))
        if None in ids:
            if len(self) > REMEMBERED:
                self.clear()
            new = [w for w in set(words) if w not in self]
            self.update(zip(new, self._encode(new)))
            ids = map(self.__getitem__, words)
        return b"".join(ids)


LOADED: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The word table of a tokenizer file, loaded once per Python worker."""
    if path not in LOADED:
        LOADED[path] = WordIds(path)
    return LOADED[path]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenise ``docs``, end each with ``end_id`` and cut those longer than ``capacity``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer_file).of_text
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids_of(text.as_py()) + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")).mapInArrow(pieces, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Plan the packing of ``counts[length]`` pieces per length into sequences of ``capacity``.

    Large pieces (over a third of the capacity) go first: each, from the
    longest down, is matched with the longest other large piece that fits
    beside it, so at most two share a sequence.  Smaller pieces follow from the
    longest down, each into the tightest gap that takes it.  Equal lengths are
    placed together, so the plan's size depends on the number of lengths.

    Rows: length, first rank among the pieces of that length, first sequence,
    pieces per sequence, offset of the first in the sequence.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    taken: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> (first sequence, sequences)
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, count: int, first: int, each: int, offset: int) -> None:
        plan.append((length, taken[length], first, each, offset))
        taken[length] += count
        left[length] -= count

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            partner = next((m for m in large if m <= min(n, capacity - n) and left[m] > (m == n)), None)
            if partner is None:
                count = left[n]
                place(n, count, sequences, 1, 0)
                gaps[capacity - n].append((sequences, count))
            elif partner == n:
                count = left[n] // 2
                if 2 * n == capacity:
                    place(n, 2 * count, sequences, 2, 0)
                else:
                    place(n, count, sequences, 1, 0)
                    place(n, count, sequences, 1, n)
                gaps[capacity - 2 * n].append((sequences, count))
            else:
                count = min(left[n], left[partner])
                place(n, count, sequences, 1, 0)
                place(partner, count, sequences, 1, n)
                gaps[capacity - n - partner].append((sequences, count))
            sequences += count
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        for gap in range(n, capacity + 1):
            while gaps.get(gap) and left[n]:
                first, count = gaps[gap].pop()
                each = gap // n
                full = min(count, left[n] // each)
                if full:
                    place(n, full * each, first, each, capacity - gap)
                    gaps[gap - each * n].append((first, full))
                    first, count = first + full, count - full
                if count and left[n]:
                    some = left[n]
                    place(n, some, first, some, capacity - gap)
                    gaps[gap - some * n].append((first, 1))
                    first, count = first + 1, count - 1
                if count:
                    gaps[gap].append((first, count))
            if not left[n]:
                break
        if left[n]:
            each = capacity // n
            full, some = divmod(left[n], each)
            if full:
                place(n, full * each, sequences, each, 0)
                gaps[capacity - each * n].append((sequences, full))
                sequences += full
            if some:
                place(n, some, sequences, some, 0)
                gaps[capacity - some * n].append((sequences, 1))
                sequences += 1
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all ``docs`` into few sequences of at most ``capacity`` tokens.

    Returns per piece of a document: ``doc_id``, ``piece``, ``start`` (tokens
    of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian uint32), ``sequence_id`` and ``offset`` (its place there).
    Only documents above the capacity are cut.  The driver plans on the
    histogram of lengths, which has at most ``capacity`` entries; every piece
    then finds its place by its rank among the pieces of its length.

    A null or empty text is its end token alone.  Repeated rows and rows
    without an id are packed like any other; an empty table gives an empty
    result.
    """
    pieces = staged(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), "token-pieces")
    counts = {int(n): int(c) for n, c in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    starts = (plan[:, 0] << 48) | plan[:, 1]

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = plan[np.searchsorted(starts, (length << 48) | rank, side="right") - 1]
            nth = rank - row[:, 1]
            sequence, offset = row[:, 2] + nth // row[:, 3], row[:, 4] + nth % row[:, 3] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = gapless_rank(pieces, "length", ["doc_id", "piece", "start", "ids_crc32"], "rank", cells=max(64, max(counts.values(), default=0) // RANKED))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, "rank").mapInArrow(seat, PIECES + ", sequence_id long, offset long")
