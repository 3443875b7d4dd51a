"""Token counts of byte-level BPE vocabularies by finite-state transducers.

The vocabulary is compiled into a deterministic transducer over bytes.  Each transition says by
how many tokens the encoding grows (or, when tokens merge into one, shrinks), so the sum along
a word is its token count and no token list is built.  States are compiled when first reached:
a state is the set of tokens that may be in progress, with the token before each.

Texts are cut into chunks.  A chunk's state map holds what the chunk does for any state it may
be entered in: the unit at its head that may continue an open one, the count of everything
settled inside, and the unit still open at its tail.  Maps compose associatively and are
combined by a balanced scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.llm.common import BoundedCache, documents, map_batches, text_of, tokenizer_file
from retainkit.llm.merges import Merges

#: The split pattern of byte-level BPE pre-tokenizers.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode's white space.
BLANK = r"\t\n\x0b\x0c\r \x85\xa0  -     　"


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from
    256 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class CountingTransducer:
    """Transitions from (state, byte) to (state, change of the token count).

    States and the nodes of the token trie are numbers, and one table holds all transitions, so
    a large transducer stays small in memory.
    """

    def __init__(self, merges: Merges, tokens: list[str], state_limit: int = 250_000):
        self.merges = merges
        self.state_limit = state_limit
        self.children: dict[int, int] = {}  # by node * 256 + byte
        self.token_at: list[str | None] = [None]
        for token in tokens:
            node = 0
            for byte in token.encode("latin-1"):
                node = self.children.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(None)
            self.token_at[node] = token
        self.grows = bytearray(len(self.token_at))
        for edge in self.children:
            self.grows[edge >> 8] = 1
        self._reset()

    def _reset(self) -> None:
        self.states: list[tuple] = [(None, ())]
        self.numbers: dict[tuple, int] = {}
        self.steps: dict[int, tuple[int, int]] = {}  # by state * 256 + byte

    def count(self, word: bytes) -> int:
        if len(self.states) > self.state_limit:
            self._reset()
        state, total, known = 0, 0, self.steps.get
        for byte in word:
            state, change = known(state << 8 | byte) or self._compile(state, byte)
            total += change
        return total

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        last, open_tokens = self.states[state]
        going, ended, change = [], None, 0
        for node, before, behind in (*open_tokens, (0, last, 0)):
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            if ended is None and (token := self.token_at[node]) is not None:
                if before is None or self.merges.fits(before, token):
                    ended, change = token, behind + 1
            if self.grows[node]:  # a token that can't grow doesn't matter later
                going.append((node, before, behind))
        # Counts are kept relative to the token that ends here.
        key = ended, tuple([(node, before, behind - change) for node, before, behind in going])
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
        step = self.steps[state << 8 | byte] = number, change
        return step


class StateMap(NamedTuple):
    """What a chunk of text does to a count, whatever unit is open before it."""

    head: str
    settled: int
    tail: str | None  # None: the whole chunk is one unit, held in head


class TokenCounter:
    def __init__(self, path: str, chunk_chars: int = 1 << 16):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], byte_letters()
        as_bytes = lambda token: "".join(chr(letters[c]) for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        priority = {as_bytes(a + b): n for n, (a, b) in enumerate(merges)}
        rules = Merges(priority)
        self.transducer = CountingTransducer(rules, [chr(b) for b in range(256)] + list(rules.halves))
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec.get("added_tokens", [])) or r"(?!)")
        self.pieces = regex.compile(PIECES)
        # A piece never goes on from a visible character to white space, so a unit is white
        # space and the visible characters after it.
        self.units = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
        self.known = BoundedCache(self._count_unit, limit=300_000)
        self.known_pieces = BoundedCache(self._count_piece, limit=300_000)  # " word" of "word," and "word."
        self.chunk_chars = chunk_chars

    def count(self, text: str) -> int:
        if not text:
            return 0
        maps = [self.state_map(text[i : i + self.chunk_chars]) for i in range(0, len(text), self.chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, settled, tail = maps[0]
        return self.known[head] + settled + (self.known[tail] if tail else 0)

    def state_map(self, chunk: str) -> StateMap:
        units = self.units.findall(chunk)
        if len(units) == 1:
            return StateMap(units[0], 0, None)
        return StateMap(units[0], sum(map(self.known.__getitem__, units[1:-1])), units[-1])

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        """The map of two neighbouring chunks; the unit over their border is counted here."""
        units = self.units.findall((left.head if left.tail is None else left.tail) + right.head)
        head = units.pop(0) if left.tail is None else left.head
        tail = right.tail if right.tail is not None else units.pop() if units else None
        return StateMap(head, left.settled + right.settled + sum(map(self.known.__getitem__, units)), tail)

    def _count_unit(self, unit: str) -> int:
        """A special token's text counts as that one token, as the library has it."""
        plain = self.special.split(unit)
        return len(plain) - 1 + sum(self.known_pieces[piece] for part in plain for piece in self.pieces.findall(part))

    def _count_piece(self, piece: str) -> int:
        return self.transducer.count(piece.encode("utf-8", "surrogatepass"))


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) per document.

    Missing and empty texts have no bytes and no tokens.  Rows that repeat are all returned.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary_path)
        for batch in batches:
            n = [counter.count(x) for x in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = text_of()
    rows = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = map_batches(rows, count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's count in the 50k byte-level vocabulary, against 512 tokens."""
    return token_counts(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), limit=512)
