"""SentencePiece encoding and decoding of merge-type (BPE) models by a prefix table.

For every prefix of a text unit the table keeps the one token that ends the prefix's encoding.
An automaton over all pieces finds the tokens that end at a position; the right one is the
token that may follow the last token of the remaining shorter prefix.  The ids are then read
off backwards from the end.  The work is linear in the text and needs no merge queue.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from retainkit.llm.common import BoundedCache, documents, map_batches, text_of, tokenizer_file
from retainkit.llm.merges import Merges

SPACE = "▁"  # the visible character that stands for a space inside pieces


class PieceEncoder:
    """Encodes like the model's own library, without begin or end ids."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
        ordinary = sorted(set(ids) - set(special))
        self.id_of = {model.id_to_piece(i): i for i in ordinary}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(model.is_byte(i) for i in self.byte_ids):
            raise ValueError("the model has no byte fallback")
        self.surface = [b""] * len(ids)
        for piece, i in self.id_of.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([byte])
        runs = {p for p in self.id_of if len(p) > 1 and not p.strip(SPACE)}
        self.space_runs = runs
        order = sorted((p for p in self.id_of if len(p) > 1 and p not in runs), key=lambda p: -model.get_score(self.id_of[p]))
        self.merges = Merges({p: n for n, p in enumerate(order)})
        self.automaton = ahocorasick.Automaton()
        for piece in self.id_of:
            if len(piece) == 1 or piece in self.merges.halves:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        inner = {c for p in order for c in p[1:]}
        breaks = "".join(c for c in "\n\r\t" if c not in self.id_of)
        if SPACE in inner:
            raise ValueError("a piece continues over a space")
        # No piece reaches over these ends, so units are encoded one by one and remembered.
        self.units = re.compile(f"[{breaks}]|{SPACE}+[^{SPACE}{breaks}]*|[^{SPACE}{breaks}]+" if breaks else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.known = BoundedCache(self._encode_unit)

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        out: list[int] = []
        for ids in map(self.known.__getitem__, self.units.findall(SPACE + text.replace(" ", SPACE))):
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids that ``encode`` gave, without the space put in front."""
        return b"".join(map(self.surface.__getitem__, ids))[1:].decode("utf-8", "replace")

    def _encode_unit(self, unit: str) -> tuple[int, ...]:
        word = unit.lstrip(SPACE)
        spaces = len(unit) - len(word)
        if spaces and word:
            tokens = self._tokens(SPACE + word)
            if tokens[0] == SPACE:  # it joined no letter, so it belongs to the run of spaces
                tokens = tokens[1:]
            else:
                spaces -= 1
        else:
            tokens = self._tokens(word)
        ids: list[int] = []
        for token in self._space_tokens(spaces) + tokens:
            if token in self.id_of:
                ids.append(self.id_of[token])
            else:
                ids += [self.byte_ids[b] for b in token.encode("utf-8", "surrogatepass")]
        return tuple(ids)

    def _tokens(self, word: str) -> list[str]:
        """The tokens of a word; characters without a piece stand alone."""
        last: list[str | None] = [None] * (len(word) + 1)  # the last token of each prefix
        fits, known = self.merges.fits, self.merges.known_pairs
        for end, token in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                start = end - len(token)
                before = last[start]
                if not start or before is None or known.get((before, token)) or fits(before, token):
                    last[end] = token
        tokens, end = [], len(word)
        while end:
            token = last[end] or word[end - 1]
            tokens.append(token)
            end -= len(token)
        return tokens[::-1]

    def _space_tokens(self, n: int) -> list[str]:
        """Runs of spaces merge last, all with one priority and so from the left."""
        tokens: list[str] = []
        for _ in range(n):
            tokens.append(SPACE)
            while len(tokens) > 1 and tokens[-2] + tokens[-1] in self.space_runs:
                tokens[-2:] = [tokens[-2] + tokens[-1]]
        return tokens


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encoded_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids (array of int) and the text decoded from them, one row per document.

    Missing and empty texts have no ids.  Rows that repeat are all returned.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            ids = [encoder.encode(x) for x in batch["text"].to_pylist()]
            decoded = [encoder.decode(x) for x in ids]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return map_batches(docs.select("doc_id", text_of().alias("text")), encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """The length and digests of each document's ids and decoded text."""
    return encoded_pieces(docs, model_path).selectExpr(
        "doc_id",
        "cast(size(ids) as bigint) AS n_tokens",
        "sha2(array_join(ids, ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the 32k piece model and decoded again."""
    return piece_digests(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
