"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from opsbeam.llm.text_arrays import slices
from opsbeam.session import ship_package

#: The pattern that splits a text before merging, the same for all rank files used here.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Rank files beyond this are refused, since every executor gets a copy.
RANK_FILE_BYTES = 64 << 20

#: Characters that are encoded at a time.
PIECE = 1 << 18

# No match of the pattern runs past the last character before a white space, and none
# looks back, so a text encodes alike in one piece or cut there.
_SAFE = re.compile(r"\S(?=[ \n])")

# Python counts four control characters as white space that the pattern doesn't.
_SPACE = r"[^\S\x1c-\x1f]"


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of the contents of a rank file, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """The text in pieces of about ``size`` characters that can be encoded one by one."""
    start = 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def encode(text: str, bpe: tiktoken.Encoding, size: int = PIECE) -> np.ndarray:
    """The ids of a text of any length.

    The library's pattern search fails on very long white space, so that is merged without
    it. It is one match, less its last character if more text follows.
    """
    ids, done = [], 0
    for run in re.finditer(f"{_SPACE}{{{max(size, 2)},}}", text):
        end = run.end() - (run.end() < len(text))
        ids += [bpe.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text[done:run.start()], size)]
        ids.append(np.array(bpe._encode_single_piece(text[run.start():end]), np.uint32))
        done = end
    ids += [bpe.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text[done:], size)]
    return np.concatenate(ids)


class _Decimals:
    """Ids as decimals joined by commas."""

    def __init__(self, top: int):
        texts = [f"{i}," for i in range(top)]
        self.width = len(texts[-1])
        self.digits = np.frombuffer("".join(t.ljust(self.width) for t in texts).encode(), np.uint8).reshape(top, -1)

    def joined(self, ids: np.ndarray) -> bytes:
        digits = self.digits[ids].ravel()
        return digits[digits != 32].tobytes()[:-1]


@lru_cache(maxsize=2)
def _decimals(top: int) -> _Decimals:
    return _Decimals(top)


def _ranks(docs: DataFrame, path: str):
    """The contents of the rank file, read on the driver and sent to each executor once."""
    if os.path.getsize(path) > RANK_FILE_BYTES:
        raise ValueError(f"rank file {path} has more than {RANK_FILE_BYTES} bytes")
    ship_package(docs.sparkSession)
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per input row: its columns but for ``text``, and ``ids`` (array of int).

    Each text is encoded whole, as ordinary text. Null and empty texts have no ids. An
    existing column ``ids`` is replaced.
    """
    ranks = _ranks(docs, rank_file)
    other = [c for c in docs.columns if c.lower() not in ("text", "ids")]

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks.value)
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                ids = [encode(t or "", bpe).astype(np.int32) for t in part["text"].to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in other), pa.ListArray.from_arrays(offsets, np.concatenate(ids))],
                    [*other, "ids"])

    schema = docs.select(*other).schema.add("ids", ArrayType(IntegerType()))
    return docs.select(*other, "text").mapInArrow(encoded, schema)


def decode_ids(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Replaces ``ids`` by ``bytes``, the raw bytes that they stand for.

    Bytes need not be valid UTF-8, as a cut row of ids may end inside a character. Null
    ids give no bytes.
    """
    ranks = _ranks(tokens, rank_file)
    other = [c for c in tokens.columns if c.lower() not in ("ids", "bytes")]

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks.value)
        for batch in batches:
            data = [bpe.decode_bytes(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in other), pa.array(data, pa.binary())],
                                             [*other, "bytes"])

    schema = tokens.select(*other).schema.add("bytes", "binary")
    return tokens.select(*other, "ids").mapInArrow(decoded, schema)


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encodes each text and decodes its ids again, and returns digests of both.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by
    commas) and ``decoded_sha256`` (the decoded bytes). Null counts as the empty text.
    """
    ranks = _ranks(docs, rank_file)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks.value)
        decimals = _decimals(bpe.n_vocab)
        for batch in batches:
            sizes, ids_sha, text_sha = [], [], []
            for text in batch["text"]:
                ids = encode(text.as_py() or "", bpe)
                sizes.append(len(ids))
                ids_sha.append(hashlib.sha256(decimals.joined(ids)).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode_bytes(ids.tolist())).hexdigest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids_sha, pa.string()),
                                              pa.array(text_sha, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
