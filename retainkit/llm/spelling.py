"""Groups of spelling variants, by a bit-sliced position index over the vocabulary.

Two words are near if exactly one letter is inserted, left out or replaced.  One edit leaves a
word's first or its second half intact, so words only meet others that share a half.  Such a cell
keeps one set of words, as bits, for each (position, letter).  A word is read letter by letter
against these sets: one running set holds the words without an error so far, three hold those with
one, whose letters lie at the same, the previous or the next position from then on.  Each step
handles all words of the cell at once.

A word's form is its most frequent near word, if that is much more frequent.  Forms lead on from
rare misspellings to the usual spelling, the root.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainkit.llm.common import map_batches, stored
from retainkit.llm.near_copies import in_cells

LETTERS = r"[A-Za-zÀ-ÿ]+"


def word_counts(docs: DataFrame, letters: int = 6, occurrences: int = 5) -> DataFrame:
    """word and n: words of at least ``letters`` letters that occur often enough.

    Words are runs of Latin letters; only A to Z are lower-cased.  Missing and empty texts have
    none.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    words = runs.filter(F.char_length("word") >= letters).select(F.translate("word", ascii_uppercase, ascii_lowercase).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= occurrences)


def near_words(words: list[str], short: int, by_suffix: bool) -> Iterator[int]:
    """For each of the words, all of ``short`` or one more letters, those near it, as bits.

    Pairs of two longer words are left to the cells of their own length, and with ``by_suffix``
    pairs that share the first half as well to the cell of that half.
    """
    at: dict[tuple[int, str], int] = defaultdict(int)
    of_length: dict[int, int] = defaultdict(int)
    opening: dict[str, int] = defaultdict(int)
    for bit, word in enumerate(words):
        of_length[len(word)] |= 1 << bit
        opening[word[: short // 2]] |= 1 << bit
        for place in enumerate(word):
            at[place] |= 1 << bit
    everyone = (1 << len(words)) - 1
    for bit, word in enumerate(words):
        equal, replaced, without, extra = everyone, 0, 0, 0
        for i, letter in enumerate(word):
            here = at.get((i, letter), 0)
            replaced = replaced & here | equal
            without = without & at.get((i - 1, letter), 0) | equal
            extra = (extra | equal) & at.get((i + 1, letter), 0)
            equal &= here
        if len(word) == short:
            near = replaced & of_length[short] | (extra | equal) & of_length[short + 1]
        else:
            near = without & of_length[short]
        if by_suffix:
            near &= ~opening[word[: short // 2]]
        yield near & ~(1 << bit)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and cell the number of near words and the most frequent one of them."""
    columns = ["cell", "key", "n", "short", "by_suffix", "block", "alone"]
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns)))
    found: list[tuple[str, int, int, str]] = []
    for _, cell in groupby(rows, key=lambda row: row[0]):
        _, words, n, short, by_suffix, block, alone = zip(*cell)
        if len(words) < 2:
            continue
        of_block: dict[int, int] = defaultdict(int)
        if not alone[0]:
            for bit, b in enumerate(block):
                of_block[b] |= 1 << bit
        for i, near in enumerate(near_words(list(words), short[0], by_suffix[0])):
            near &= ~of_block[block[i]]  # words of one block meet in that block's own cell
            if near:
                best = (near & -near).bit_length() - 1  # the first one, as words come by falling n
                found.append((words[i], near.bit_count(), n[best], words[best]))
        if len(found) > 50_000:
            yield _found(found)
            found = []
    if found:
        yield _found(found)


def _found(rows: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
    word, n_near, form_n, form = zip(*rows)
    return pa.record_batch([pa.array(word), pa.array(n_near, pa.int64()), pa.array(form_n, pa.int64()), pa.array(form)], ["word", "n_near", "form_n", "form"])


def near_counts(words: DataFrame, limit: int) -> DataFrame:
    """word, n_near and best (its most frequent near word and that one's n), for words with any.

    ``words`` has word and n, each word once.  Cells of over ``limit`` words are cut into blocks
    that meet pairwise in separate cells.
    """
    length = F.char_length("word")
    short = words.select(F.col("word").alias("key"), "n", F.explode(F.array(length - 1, length)).alias("short"))
    half = F.floor(F.col("short") / 2).cast("int")
    halves = F.array(
        F.struct(F.lit(False).alias("by_suffix"), F.substring("key", F.lit(1), half).alias("half")),
        F.struct(F.lit(True).alias("by_suffix"), F.right("key", F.col("short") - half).alias("half")),
    )
    rows = short.withColumn("half", F.explode(halves)).select("key", "n", "short", "half.by_suffix", F.struct("short", "half").alias("group"))
    # Hot halves are dealt over several cells.
    cells = in_cells(rows, "group", limit).repartition("cell").sortWithinPartitions("cell", F.desc("n"), "key")
    found = map_batches(cells, _compare, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct(F.col("best.form").alias("form"), (-F.col("best.less")).alias("n")).alias("best")
    )


def roots(forms: DataFrame) -> DataFrame:
    """word and root: the end of the chain that starts with a word's form.

    ``forms`` has word and form.  Every round doubles the steps taken, so few rounds are needed.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.select("word", "root").join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.filter("moved").isEmpty():
            return steps.select("word", "root")


def spelling_variants(docs: DataFrame, letters: int = 6, occurrences: int = 5, times: int = 5, limit: int = 20_000) -> DataFrame:
    """Every frequent word with its form, root, n, n_near and form_n.

    ``form`` is the near word with the largest n (ties: the smallest in code-point order) if it
    occurs at least ``times`` as often, else null; ``root`` is the word itself without one.
    No documents give no words; further columns are ignored.  ``limit`` bounds the words that one
    task compares at once.
    """
    words = stored(word_counts(docs, letters, occurrences))
    with_near = words.join(near_counts(words, limit), "word", "left")
    usual = F.when(F.col("best.n") >= times * F.col("n"), F.col("best"))
    known = stored(with_near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), usual.alias("usual")))
    chains = roots(known.filter("usual IS NOT NULL").select("word", "usual.form"))
    return known.join(chains, "word", "left").select(
        "word", "usual.form", F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("usual.n").alias("form_n")
    )
