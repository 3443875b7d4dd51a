"""Packing of tokenized documents into few sequences by hierarchical best fit.

Every partition packs its own pieces by best fit and gives out the sequences that are as good
as full.  Sequences with room left go on as items: groups of ``fan_in`` partitions put them
together and pack again, round by round, until one group is left.  Two sequences that are both
at most half full always merge, so a group has at most one of these, and it only needs the
emptiest few of the others as partners.  A round therefore passes on a fixed number of
sequences per group, whatever the input's size.  Pieces carry their token ids along, so each
sequence is complete as soon as it is closed.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retainkit.llm.common import documents, map_batches, stored, text_of, tokenizer_file

PIECE = "doc_id {id}, piece int, start bigint, length bigint, ids binary"


class WordIds:
    """Little-endian 32-bit ids of texts, with the ids of each word remembered.

    For vocabularies that split at white space and drop it.
    """

    def __init__(self, path: str, limit: int = 700_000, longest: int = 48):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit, self.longest = limit, longest
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Each distinct word of the batch is looked up once; its ids are then dealt out."""
        split = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids = self._ids_of_words(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        flat = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        code = words.indices.to_numpy()
        size = sizes[code]
        ends = np.concatenate(([0], size.cumsum()))
        place = np.repeat((sizes.cumsum() - sizes)[code] - ends[:-1], size) + np.arange(ends[-1])
        dealt = flat[place]
        borders = ends[split.offsets.to_numpy()]
        out = [dealt[i:j].tobytes() for i, j in zip(borders[:-1], borders[1:])]
        for i, text in enumerate(texts):
            # Arrow splits at these four separators, the vocabulary doesn't.
            if any(c in text for c in "\x1c\x1d\x1e\x1f"):
                out[i] = self._ids([text])[0]
        return out

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.limit:
            self.known.clear()
        ids = list(map(self.known.get, words))
        new = [word for word, x in zip(words, ids) if x is None]
        # Signs behind a letter or figure are tokens of their own, so "word," needs only "word".
        split = {word: stem for word in new if (stem := self._without_signs(word)) != word}
        parts = [word for word in new if word not in split]
        parts += {x for word, stem in split.items() for x in (stem, word[len(stem) :])} - self.known.keys() - set(parts)
        for of_letters, encode in ((True, self._ids_of_letters), (False, self._ids)):
            chosen = [x for x in parts if x.isalpha() == of_letters]
            for i in range(0, len(chosen), 10_000):
                self.known.update(zip(chosen[i : i + 10_000], encode(chosen[i : i + 10_000])))
        for word, stem in split.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem) :]]
        ids = [self.known[word] if x is None else x for word, x in zip(words, ids)]
        for word in [x for x in (*split, *parts) if len(x) > self.longest]:
            del self.known[word]
        return ids

    def _without_signs(self, word: str) -> str:
        stem = word.rstrip(punctuation)
        if stem == word or not stem or not stem[-1].isalnum() or any(x in word for x in self.special):
            return word
        return stem

    def _ids_of_letters(self, words: list[str], run: int = 200) -> list[bytes]:
        """Words of letters are encoded as running text, which costs less than one by one.

        Each has one token that ends a word, its last; a run where that doesn't hold is encoded
        word by word.
        """
        runs = [words[i : i + run] for i in range(0, len(words), run)]
        found = self.tokenizer.encode_batch_fast([" ".join(x) for x in runs], add_special_tokens=False)
        out = []
        for members, encoding in zip(runs, found):
            ids = np.array(encoding.ids, "<u4")
            ends = [0, *(4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()]
            blob = ids.tobytes()
            whole = len(ends) == len(members) + 1
            out += [blob[i:j] for i, j in pairwise(ends)] if whole else self._ids(members)
        return out

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def by_bytes(batch: pa.RecordBatch, limit: int = 6_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of about ``limit`` bytes of text: common words are looked up once in each."""
    upto = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.flatnonzero(np.diff(upto // limit, prepend=-1)).tolist()
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def piece_cutter(vocabulary_path: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns documents into ids with ``end_id`` behind, cut into pieces of ``capacity`` where longer.

    ``ids`` holds a piece's ids as little-endian 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(vocabulary_path), array("I", [end_id]).tobytes()
        for batch in batches:
            for part in by_bytes(batch):
                rows = []
                for row, ids in enumerate(encoder.encode_batch(part["text"].to_pylist())):
                    ids += end
                    for piece, i in enumerate(range(0, len(ids), 4 * capacity)):
                        block = ids[i : i + 4 * capacity]
                        rows.append((row, piece, i // 4, len(block) // 4, block))
                row, piece, start, length, blocks = zip(*rows)
                yield pa.record_batch(
                    [part["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(blocks, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return cut


def as_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece as an item of its own, with its length as used and room for its offset."""
    for batch in batches:
        n = batch.num_rows
        rows = pa.StructArray.from_arrays([*batch.columns, pa.array(np.zeros(n, np.int64))], [*batch.schema.names, "offset"])
        yield pa.record_batch([batch["length"], pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32)), rows)], ["used", "items"])


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item positions: largest item first, each into the fullest bin that has room.

    ``rooms`` has bit r set while a bin with r tokens of room is open, so the best fit is the
    lowest set bit from the item's size on.
    """
    bins: list[list[int]] = []
    open_bins: dict[int, list[int]] = {}
    rooms = 0
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        room -= size
        if room:
            open_bins.setdefault(room, []).append(chosen)
            rooms |= 1 << room
    return bins


def pack_pieces(
    pieces: DataFrame, capacity: int, fan_in: int = 8, block_pieces: int = 200_000, block_tokens: int = 4_000_000, cut: Callable | None = None, cut_schema: str = ""
) -> DataFrame:
    """``pieces`` (with a length of at most ``capacity``) with sequence_id and offset added.

    Offsets are gapless from 0 in each sequence.  No pieces give no sequences.  A partition is
    packed in blocks of ``block_pieces`` or ``block_tokens``, which bounds memory.
    With ``cut``, the rows given are no pieces yet: it makes them, with ``cut_schema``, in the
    process that packs them.
    """
    fields = StructType.fromDDL(cut_schema) if cut else pieces.schema
    columns = fields.names
    item = f"struct<{','.join(f'`{f.name}`:{f.dataType.simpleString()}' for f in fields)},offset:bigint>"
    schema = f"open boolean, used bigint, items array<{item}>"
    members = pa.list_(pa.struct([]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, list]] = []
        kind = members

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            bins = best_fit([used for used, _ in held], capacity)
            made = [(sum(held[i][0] for i in x), [row for i in x for row in held[i][1]]) for x in bins]
            made.sort(key=lambda x: x[0])
            for _, rows in made:
                at = 0
                for row in rows:
                    row["offset"] = at
                    at += row["length"]
            small = sum(2 * used <= capacity for used, _ in made)
            keep = small + fan_in
            held[:] = []
            if not last:  # the open ones join the next block
                held.extend(made[:keep])
                made, keep = made[keep:], 0
            for i in range(0, len(made), 500):
                part = made[i : i + 500]
                yield pa.record_batch(
                    [pa.array([i + n < keep and used < capacity for n, (used, _) in enumerate(part)]), pa.array([x[0] for x in part], pa.int64()), pa.array([x[1] for x in part], kind)],
                    ["open", "used", "items"],
                )

        tokens = 0
        for batch in batches:
            kind = batch.schema.field("items").type
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                held += zip(part["used"].to_pylist(), part["items"].to_pylist())
                tokens += pc.sum(part["used"]).as_py()
                if len(held) >= block_pieces or tokens >= block_tokens:
                    yield from packed(last=False)
                    tokens = sum(used for used, _ in held)
        if held:
            yield from packed(last=True)

    first = map_batches(pieces, lambda batches: pack(as_items(cut(batches) if cut else batches)), schema)
    level = stored(first.withColumn("group", F.spark_partition_id()), compression="zstd")
    groups = (level.agg(F.max("group")).first()[0] or 0) + 1
    done = [level.filter("not open").select("items")]
    while groups > 1:
        groups = -(-groups // fan_in)
        waiting = level.filter("open").withColumn("group", F.col("group") % groups)
        again = waiting.repartition(groups, "group").select("used", "items")
        level = stored(map_batches(again, pack, schema).withColumn("group", F.spark_partition_id()), compression="zstd")
        done.append(level.filter("not open").select("items"))
    done.append(level.filter("open").select("items"))
    sequences = done[0]
    for part in done[1:]:
        sequences = sequences.unionByName(part)
    return (
        sequences.withColumn("sequence_id", F.monotonically_increasing_id())
        .select("sequence_id", F.explode("items").alias("item"))
        .select(*(F.col("item")[c].alias(c) for c in columns), "sequence_id", "item.offset")
    )


def packed_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of a document, with its ids, its sequence and its place there.

    A sequence is the ``ids`` of its rows in the order of ``offset``; ``ids_crc32`` is their
    checksum.  Every document ends with ``end_id``, so a missing or empty text is a piece of one
    token.  Only documents longer than ``capacity`` are cut.  Repeated rows are packed each.
    """
    # Inputs laid out by source or length are mixed first, so every partition has partners of all sizes.
    mixed = docs.select("doc_id", "text").repartition(F.xxhash64("doc_id", "text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    cut = piece_cutter(vocabulary_path, capacity, end_id)
    packed = pack_pieces(mixed.select("doc_id", text_of().alias("text")), capacity, cut=cut, cut_schema=PIECE.format(id=id_type))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset", "ids")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of at most 4096 tokens, with checksums of the ids."""
    return packed_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json")).drop("ids")
