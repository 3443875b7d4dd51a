"""Packed id matrices for training, made by best-fit decreasing with a segment tree.

Documents become token ids.  Those longer than a row are split without loss, and a block of
pieces is packed largest first, each into the fullest row that still has room.  A segment tree
over the rows' free space finds that row in logarithmic time.  Each output row is one line of
the matrix with all that attention kernels need to keep its documents apart.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from retainkit.llm.common import documents, map_batches, text_of, tokenizer_file
from retainkit.llm.token_counts import PIECES

SCHEMA = "doc_ids array<{id}>, starts array<bigint>, input_ids binary, cu_seqlens array<int>, position_ids binary"


class FreeSpace:
    """Segment tree over amounts of free space: how many open rows have each."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, space: int, row: int) -> None:
        self.rows.setdefault(space, []).append(row)
        self._change(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (space, row) with the least space of at least ``size``."""
        node = size + self.leaves
        while not self.open[node]:
            while node & 1:  # nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        space = node - self.leaves
        self._change(space, -1)
        return space, self.rows[space].pop()

    def _change(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.open[node] += by
            node >>= 1


def fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of item positions; no row exceeds ``capacity``."""
    rows: list[list[int]] = []
    free = FreeSpace(capacity)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        space, row = free.take(sizes[item]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        if space > sizes[item]:
            free.add(space - sizes[item], row)
    return rows


@lru_cache(maxsize=2)
def byte_encoding(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}), len(ranks)


def token_matrix(docs: DataFrame, ranks_path: str, row_tokens: int = 2048, block_tokens: int = 4_000_000) -> DataFrame:
    """One row per line of the packed matrix.

    ``input_ids``: ``row_tokens`` little-endian unsigned 32-bit ids, each document followed by
    the end id (the first id after the vocabulary), the rest filled with it.  ``doc_ids`` and
    ``starts``: the documents in the line and where in their ids each piece starts.
    ``cu_seqlens``: the pieces' borders, from 0.  ``position_ids``: 32-bit positions that start
    at 0 again with each piece and in the filling.  A missing or empty text is its end id
    alone.  Repeated rows are packed each.  Blocks of about ``block_tokens`` are packed at a
    time, which bounds memory.
    """

    def lines(pieces: list[tuple[object, int, np.ndarray]], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        _, end = byte_encoding(ranks_path)
        packed = fit_decreasing([len(ids) for _, _, ids in pieces], row_tokens)
        for at in range(0, len(packed), 1_000):
            out: list[tuple] = []
            for row in packed[at : at + 1_000]:
                parts = [pieces[i] for i in row]
                borders = np.cumsum([0, *(len(ids) for _, _, ids in parts)])
                line = np.full(row_tokens, end, "<u4")
                line[: borders[-1]] = np.concatenate([ids for _, _, ids in parts])
                lengths = np.diff(np.append(borders, row_tokens))
                positions = np.arange(row_tokens) - np.repeat(borders, lengths)
                out.append(([d for d, _, _ in parts], [s for _, s, _ in parts], line.tobytes(), borders.tolist(), positions.astype("<u4").tobytes()))
            kinds = [pa.list_(id_type), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.binary()]
            names = ["doc_ids", "starts", "input_ids", "cu_seqlens", "position_ids"]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = byte_encoding(ranks_path)
        pieces: list[tuple[object, int, np.ndarray]] = []
        held, id_type = 0, pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encoding.encode_ordinary(text.as_py()), end], "<u4")
                pieces += [(doc_id, i, ids[i : i + row_tokens]) for i in range(0, len(ids), row_tokens)]
                held += len(ids)
                if held >= block_tokens:
                    yield from lines(pieces, id_type)
                    pieces, held = [], 0
        if pieces:
            yield from lines(pieces, id_type)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", text_of().alias("text")), pack, SCHEMA.format(id=id_type))


def write_token_matrix(matrix: DataFrame, path: str) -> None:
    """Write the lines as Parquet; existing output is an error, never overwritten."""
    matrix.write.option("compression", "zstd").parquet(path)


def document_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as lines of 2048 byte-level token ids."""
    return token_matrix(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))
