"""Byte-level byte-pair encoding of whole texts by a rank file, and decoding back to the very bytes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltrend.llm.batches import parts

# The split pattern that belongs to the published rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of the pattern holds white space after anything else, so texts may be cut between the two.
BOUNDARY = regex.compile(r"(?<=\S)[ \t\r\n]")
PIECE = 100_000  # characters encoded at once


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """A text in pieces of at least ``size`` characters, cut only where the pattern never matches across."""
    start = 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_and_decode(docs: DataFrame, text: str = "text", ranks: str | None = None, pattern: str = PATTERN, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all), ``ids`` (token ids of the whole text) and ``decoded`` (their bytes).

    ``ranks`` is a file of base64 tokens with their ranks; by default ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names. Special tokens written in a text are ordinary text. A null or empty
    text has no ids and decodes to no bytes. Bytes that aren't UTF-8 are read as replacement characters.
    Columns named ``ids`` or ``decoded`` are replaced. Repeated rows are encoded each.
    """
    path = Path(ranks or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    sent = docs.sparkSession.sparkContext.broadcast(path.read_bytes())  # one vocabulary file
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, sent.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        for batch in parts(batches):
            found, decoded = [], []
            for value in batch.column(0):
                whole = (value.as_py() or b"").decode("utf-8", "replace")
                ids = np.concatenate([encoding.encode_to_numpy(piece) for piece in pieces(whole)])
                found.append(ids.astype(np.int32))
                decoded.append(encoding.decode_bytes(ids.tolist()))
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], listed, pa.array(decoded, pa.binary())], [*keep, "ids", "decoded"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    return docs.select(F.col(text).cast("binary").alias("_text"), *keep).mapInArrow(run, ", ".join([*fields, "ids array<int>", "decoded binary"]))
