"""Byte-level BPE token ids of whole texts, and back."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.staging import text_or_empty

#: How texts are split before merging: contractions, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Long texts are encoded in parts of about this many characters.
PART = 50_000
#: Rows returned to Spark at a time.
ROWS = 256
#: No match of SPLIT runs on from a visible ASCII character into white space.
BOUNDARY = re.compile(r"(?<=[!-~])(?=[ \n])")
#: White space as SPLIT means it, in runs that are too long for matching.
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteBpe:
    """Encoder and decoder for a file of ranks (one base64 token and its rank per line)."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        """Token ids of a text of any length, as if it were split in one go."""
        ids: list[int] = []
        at = 0
        for blanks in BLANKS.finditer(text):
            # Such a run is one match, but for its last sign if text follows.
            end = blanks.end() - (blanks.end() < len(text))
            ids += self._encode_parts(text[at : blanks.start()])
            ids += self.encoding._encode_single_piece(text[blanks.start() : end])
            at = end
        return ids + self._encode_parts(text[at:] if at else text)

    def _encode_parts(self, text: str) -> list[int]:
        ids: list[int] = []
        at = 0
        while len(text) - at > PART:
            cut = BOUNDARY.search(text, at + PART)
            if cut is None:
                break
            ids += self.encoding.encode_ordinary(text[at : cut.start()])
            at = cut.start()
        return ids + self.encoding.encode_ordinary(text[at:] if at else text)

    def decode(self, ids: list[int]) -> bytes:
        """The tokens' bytes in a row; a single token need not be valid UTF-8."""
        return b"".join(map(self.tokens.__getitem__, ids))


LOADED: dict[str, ByteBpe] = {}


def byte_bpe(rank_file: str) -> ByteBpe:
    """The coder of a rank file, loaded once per Python worker."""
    if rank_file not in LOADED:
        LOADED[rank_file] = ByteBpe(rank_file)
    return LOADED[rank_file]


def token_ids(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``ids`` (little-endian uint32 bytes) and ``decoded`` (the bytes they stand for) of every row.

    A null text is empty and has no ids.  Repeated rows and rows without an id
    are encoded like any other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = [coder.encode(t.as_py()) for t in part.column(1)]
                columns = [part.column(0), pa.array([np.array(i, dtype="<u4").tobytes() for i in ids], pa.binary()), pa.array(map(coder.decode, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(encode, "id long, ids binary, decoded binary")
