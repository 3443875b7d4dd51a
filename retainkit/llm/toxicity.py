"""Toxicity by a linear-chain conditional random field over words.

Labels say only whether a whole document is toxic, so words get theirs by association: a word
or word beginning found in many toxic documents and in next to no clean one marks its words as
toxic.  The field learns from these labelled words with features of each word's form, and so
also tags inflected and unseen forms.  Forward-backward marginals give every word its
probability; the likely ones make up the document's score and its offending spans.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retainkit.llm.common import BoundedCache, documents, map_batches, text_of
from retainkit.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")
CHAIN = 64  # words in a chain; longer texts are several chains
BUCKETS = 1 << 18


def words_of(text: str) -> list[str]:
    """Words in lower case, found in the text as it is: lower-casing can split a word."""
    return [word.lower() for word in WORD.findall(text)]


def stems(word: str) -> set[str]:
    """The word and its beginnings of 4 to 6 characters."""
    return {word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) > n)}


def feature_ids(word: str) -> list[int]:
    """The word and its first 4 and 5 characters; finer forms learn rare clean words by heart."""
    forms = (word, f"4{word[:4]}", f"5{word[:5]}")
    return [zlib.crc32(x.encode("utf-8", "surrogatepass")) % BUCKETS for x in forms]


@dataclass
class Field:
    """Weights of features for the toxic tag, and log weights of moves between tags."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def emission(self, word: str) -> float:
        return float(np.clip(self.weights[feature_ids(word)].sum() + self.bias, -30, 30))


def marginals(emissions: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Toxic probability of each word in chains of equal length (one per row).

    Runs forward and backward on the ratio of the two tags' weights.  Also returns the forward
    ratios and the ratios that a following word passes back.
    """
    gain, move = np.exp(emissions), np.exp(moves)
    forward, back = np.empty_like(gain), np.ones_like(gain)
    forward[:, 0] = gain[:, 0]
    steps = gain.shape[1]
    for t in range(1, steps):
        f = forward[:, t - 1]
        forward[:, t] = gain[:, t] * (move[0, 1] + f * move[1, 1]) / (move[0, 0] + f * move[1, 0])
    for t in range(steps - 2, -1, -1):
        g = gain[:, t + 1] * back[:, t + 1]
        back[:, t] = (move[1, 0] + move[1, 1] * g) / (move[0, 0] + move[0, 1] * g)
    odds = forward * back
    return odds / (1 + odds), forward, gain * back


def in_chains(values: np.ndarray, fill: float) -> np.ndarray:
    """A text's values as rows of CHAIN, the last one filled up."""
    rows = -(-len(values) // CHAIN)
    out = np.full(rows * CHAIN, fill, values.dtype)
    out[: len(values)] = values
    return out.reshape(rows, CHAIN)


def toxic_stems(toxic: list[str], clean: list[str]) -> set[str]:
    """Forms in at least 1% of the toxic texts (two at least) and 50 times rarer in clean ones."""
    forms = lambda text: set().union(*map(stems, set(words_of(text))))
    in_toxic = Counter()
    for text in toxic:
        in_toxic.update(forms(text))
    common = {s: n for s, n in in_toxic.items() if n >= max(2, len(toxic) / 100)}
    in_clean = Counter()
    for text in clean:
        in_clean.update(common.keys() & forms(text))
    return {s for s, n in common.items() if n / len(toxic) > 50 * in_clean[s] / max(1, len(clean))}


def fit_field(texts: list[str], toxic: list[int], epochs: int = 40, chains: int = 6_000, rate: float = 0.3) -> Field:
    """Train on texts with their 0/1 labels; without toxic texts every word is clean.

    At most ``chains`` chains of words are used, half of them with toxic words.
    """
    field = Field(np.zeros(BUCKETS), -6.0, np.zeros((2, 2)))
    groups = [[x for x, y in zip(texts, toxic) if y == kind] for kind in (0, 1)]
    if not groups[1]:
        return field
    marked = toxic_stems(groups[1], groups[0])
    number: dict[str, int] = {}
    rows, tags = [], []
    tag_of = BoundedCache(lambda w: not marked.isdisjoint(stems(w)))
    for text in texts:
        if words := words_of(text):
            rows.append(in_chains(np.array([number.setdefault(w, len(number)) for w in words], np.int32), -1))
            tags.append(in_chains(np.array([tag_of[w] for w in words], np.float32), 0.0))
    if not rows:
        return field
    ids, tag = np.concatenate(rows), np.concatenate(tags)
    # Every chain with toxic words up to half the number, the others in an even spread.
    with_toxic, without = np.flatnonzero(tag.any(1)), np.flatnonzero(~tag.any(1))
    spread = lambda x, n: x[np.linspace(0, len(x) - 1, min(n, len(x))).astype(int)] if len(x) else x
    chosen = np.concatenate([spread(with_toxic, chains // 2), spread(without, chains // 2)])
    ids, tag = ids[chosen], tag[chosen]
    real = ids >= 0
    used, ids = np.unique(ids, return_inverse=True)
    vocabulary = list(number)
    features = np.array([feature_ids(vocabulary[i]) for i in used])  # the filling is clean anyway
    n = real.sum()
    squares, bias_square, move_square = np.full(BUCKETS, 1e-8), 1e-8, np.full((2, 2), 1e-8)
    observed = np.array([[((tag[:, :-1] == i) & (tag[:, 1:] == j) & real[:, 1:]).sum() for j in (0, 1)] for i in (0, 1)]) / n
    for _ in range(epochs):
        by_word = np.clip(field.weights[features].sum(1) + field.bias, -30, 30)
        emissions = np.where(real, by_word[ids], -30.0)
        p, forward, passed = marginals(emissions, field.moves)
        error = np.where(real, p - tag, 0.0)
        word_error = np.bincount(ids[real], error[real], len(used))
        gradient = np.bincount(features.ravel(), np.repeat(word_error, features.shape[1]), BUCKETS) / n + 1e-7 * field.weights
        pair = np.stack([np.ones_like(p[:, 1:]), passed[:, 1:], forward[:, :-1], forward[:, :-1] * passed[:, 1:]]) * np.exp(field.moves).reshape(4, 1, 1)
        pair = np.where(real[:, 1:], pair / pair.sum(0), 0.0)
        move_gradient = pair.sum((1, 2)).reshape(2, 2) / n - observed
        squares += gradient**2
        move_square += move_gradient**2
        bias_square += (error.sum() / n) ** 2
        field.weights -= rate * gradient / np.sqrt(squares)
        field.moves -= rate * move_gradient / np.sqrt(move_square)
        field.bias -= rate * error.sum() / n / np.sqrt(bias_square)
    return field


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = 1_500) -> Field:
    """A field from at most ``sample`` toxic and as many clean labelled documents.

    Labels of held-out documents are never read.
    """
    known = labels.select("doc_id", "toxic").filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    pick = lambda kind: known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = F.broadcast(pick(1).unionByName(pick(0)))  # at most two samples of ids
    rows = docs.select("doc_id", text_of().alias("text")).join(chosen, "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return fit_field([r.text for r in rows], [int(r.toxic) for r in rows])


def toxic_scores(docs: DataFrame, field: Field, threshold: float = 0.7) -> DataFrame:
    """``docs`` with all columns in ``document``, their score, prediction and toxic spans.

    The score is the probability that at least one of the likely words (marginal of 0.5 or more)
    is toxic, or the highest marginal where none is likely.  Texts without words score 0.  ``toxic_spans`` holds start and end of
    words with a marginal of 0.5 or more, in characters.
    """
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emission = BoundedCache(lambda word: field.emission(word.lower()))
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                texts = part["text"].to_pylist()
                chains, counts = [], []
                for text in texts:
                    words = WORD.findall(text)
                    counts.append(len(words))
                    if words:
                        chains.append(in_chains(np.fromiter(map(emission.__getitem__, words), float, len(words)), -30.0))
                p = marginals(np.concatenate(chains), field.moves)[0] if chains else np.zeros((0, CHAIN))
                scores, spans, row = [], [], 0
                for text, n in zip(texts, counts):
                    rows = -(-n // CHAIN)
                    own = p[row : row + rows].ravel()[:n]
                    row += rows
                    scores.append(float(1 - np.prod(1 - own[own >= 0.5])) if (own >= 0.5).any() else float(own.max(initial=0)))
                    likely = set(np.flatnonzero(own >= 0.5).tolist())
                    found = enumerate(WORD.finditer(text)) if likely else ()
                    spans.append([{"start": m.start(), "end": m.end()} for i, m in found if i in likely])
                yield pa.record_batch([part["document"], pa.array(scores, pa.float64()), pa.array(spans, spans_type)], ["document", "score", "toxic_spans"])

    rows = docs.select(F.struct("*").alias("document"), text_of().alias("text"))
    schema = StructType([rows.schema["document"], *StructType.fromDDL("score double, toxic_spans array<struct<start:int,end:int>>")])
    scored = map_batches(rows, score, schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels that are not held out."""
    docs = documents(spark, folder)
    field = fit_on_labels(docs, read_table(spark, folder, "labels"))
    scored = toxic_scores(docs.select("doc_id", "text"), field)
    doc_id = F.col("document.doc_id")
    return scored.select(doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), "score", "predicted", "toxic_spans")
