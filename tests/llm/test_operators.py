"""Corpus operators against brute force, round trips and the tokenizer libraries.

All documents here are made up for the tests, also the personal data in them.
"""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from retainkit.llm import (
    exact_copies,
    identifiers,
    near_copies,
    residual_packing,
    resharding,
    sentence_pieces,
    spot_signatures,
    token_counts,
    token_matrices,
    toxicity,
)
from retainkit.llm.common import tokenizer_file
from retainkit.llm.components import components

SCHEMA = "doc_id bigint, text string, source string, kept int, shard string, words int"
WORDS = "the of and a house river stone walks over green light seven to is by blue door winter".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts, copies, near copies, missing and empty texts, a missing id, a repeated row."""
    texts = [sentence(i, 20 + 5 * i) for i in range(30)]
    texts += [texts[3], texts[3], texts[20].replace("house", "hut", 1), None, "", " \n ", "word", "Größe 漢字 🎉\t\x1c x", "x" * 300, sentence(99, 6_000)]
    out = [(i, x, f"s{i % 3}", 1, "a", 2) for i, x in enumerate(texts)]
    return [*out, (None, texts[5], None, None, None, None), out[7]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, none, rows):
    got = exact_copies.exact_copies(docs, fan_in=2).collect()
    by_text = {}
    for doc_id, text, *_ in rows:
        by_text.setdefault(hashlib.sha256((text or "").encode()).hexdigest(), []).append(doc_id)
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(by_text)
    for r in got:
        group = by_text[r.text_sha256]
        assert r.group_size == len(group) and r.keep_id == max(x for x in group if x is not None)
        assert not r.kept or r.doc_id == r.keep_id
    left = exact_copies.drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(by_text)
    assert exact_copies.exact_copies(none).count() == exact_copies.drop_exact_copies(none).count() == 0
    smallest = {r.keep_id for r in exact_copies.exact_copies(docs, keep="smallest").collect() if r.group_size == 3}
    assert smallest == {3}


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


@pytest.mark.parametrize("limit", [500, 3])
def test_near_copies_match_brute_force(docs, none, rows, limit):
    sets = [shingles(r[1]) for r in rows]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    got = near_copies.near_copies(docs, limit=limit).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((r.doc_id, r.n_links) for r in got), key=key) == sorted(((r[0], n) for r, n in zip(rows, links)), key=key)
    classes = {r.doc_id: r.class_id for r in got}
    assert classes[30] == classes[31] == 3 and classes[32] == classes[20] == 20 and classes[34] == classes[35] == 33
    assert near_copies.near_copies(none).count() == 0


def test_one_document_of_each_class_stays(docs):
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    ids = sorted(r.doc_id for r in left.collect())
    assert ids == [i for i in range(40) if i not in (30, 31, 32, 34, 35)]


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7), (95, 90)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == dict.fromkeys(range(41), 0) | dict.fromkeys((90, 95, 100), 90)


def odd_texts(n):
    parts = [" ", "   ", "\n", "\t", "a", "the", "ing", "'s", "'re", "é", "漢", "🎉", "<|endoftext|>", "<s>", "12", "\x00", "▁", "\x1c", "\x85", "²", "===="]
    pick = random.Random(5)
    return ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(n)]


def test_pieces_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    ours, library = sentence_pieces.PieceEncoder(path), SentencePieceProcessor(model_file=path)
    for text in odd_texts(5_000):
        ids = library.encode(text)
        assert ours.encode(text) == ids and ours.decode(ids) == library.decode(ids)


def test_word_ids_equal_the_library():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    ours, library = residual_packing.WordIds(path), Tokenizer.from_file(path)
    texts = [*odd_texts(3_000), "Don't stop, e\u0301! x<|endoftext|> a²; ΟΔΟΣ. __ (so).", "a\x1cb \x1f", "\ufb1d \u05e9\u05dc\u05d5\u05dd", "J\u030c", "long" * 99 + "!"]
    assert ours.encode_batch([]) == [] and ours.encode_batch(["", " "]) == [b"", b""]
    for text, ids in zip(texts, ours.encode_batch(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("chunk_chars", [7, 1 << 16])
def test_token_counts_equal_the_library(chunk_chars):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    ours, library = token_counts.TokenCounter(path, chunk_chars), Tokenizer.from_file(path)
    for text in odd_texts(3_000):
        assert ours.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_encodings_of_tables(docs, none, rows):
    path = tokenizer_file("piece_bpe_32k.model")
    pieces = sentence_pieces.piece_digests(docs, path).collect()
    assert len(pieces) == len(rows)
    decoded = {r.doc_id: r.decoded_sha256 for r in pieces}
    assert decoded[1] == hashlib.sha256(rows[1][1].encode()).hexdigest() and decoded[33] == hashlib.sha256(b"").hexdigest()
    counts = {r.doc_id: r for r in token_counts.token_counts(docs, tokenizer_file("byte_bpe_50k.json"), 512).collect()}
    assert counts[33].n_tokens == 0 and counts[39].over_limit and not counts[1].over_limit
    assert sentence_pieces.piece_digests(none, path).count() == 0


def test_packing_keeps_every_id(docs, none, rows):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = residual_packing.packed_documents(docs, path, capacity=256).collect()
    pieces = sorted((r.doc_id or 0, r.piece, r.start, r.length, r.ids_crc32) for r in got)
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(doc_id or 0, i // 256, i, len(ids[i : i + 256]), zlib.crc32(ids[i : i + 256].tobytes())) for i in range(0, len(ids), 256)]
    assert pieces == sorted(expected)
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256 and len(sequences) <= 1 + -(-sum(r.length for r in got) // 250)
    assert residual_packing.packed_documents(none, path).count() == 0


def test_packed_sequences_hold_their_ids(docs, rows):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts, sequences = {}, {}
    for r in sorted(residual_packing.packed_documents(docs.filter("doc_id != 7"), path, capacity=256).collect(), key=lambda r: (r.piece, r.offset)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        texts.setdefault(r.doc_id, []).extend(ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, ids))
    assert texts == {i: [*library.encode(text or "", add_special_tokens=False).ids, 1] for i, text, *_ in rows if i not in (None, 7)}
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(len(x) for _, x in parts[:i]) for i in range(len(parts))]


def test_packing_over_many_small_partitions(spark):
    """Items that only fit in unequal pairs; what one partition has paired stays together."""
    items = spark.range(4_000).selectExpr("id AS doc_id", "0 AS piece", "0L AS start", "if(id % 2 = 0, 60L, 40L) AS length", "0L AS ids_crc32")
    packed = residual_packing.pack_pieces(items.repartition(9), 100, fan_in=2, block_pieces=300)
    assert packed.count() == 4_000 and packed.select("sequence_id").distinct().count() <= 1.02 * 2_000


def test_packing_of_input_laid_out_by_length(spark):
    """One partition holds texts of 60 tokens, the other those of 40: each pair fills a sequence."""
    laid_out = spark.range(0, 400, 1, 2).selectExpr("id AS doc_id", "repeat('the ', if(id < 200, 59, 39)) AS text")
    packed = residual_packing.packed_documents(laid_out, tokenizer_file("word_bpe_49k.json"), capacity=100)
    assert packed.count() == 400 and packed.select("sequence_id").distinct().count() <= 210


def test_matrix_round_trip(docs, none, rows):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding, end = token_matrices.byte_encoding(path)
    parts = {}
    for line in token_matrices.token_matrix(docs, path, row_tokens=128).collect():
        ids, positions = np.frombuffer(line.input_ids, "<u4"), np.frombuffer(line.position_ids, "<u4")
        assert len(ids) == len(positions) == 128
        for doc_id, start, low, high in zip(line.doc_ids, line.starts, line.cu_seqlens, line.cu_seqlens[1:]):
            assert positions[low:high].tolist() == list(range(high - low))
            parts.setdefault(doc_id, {})[start] = ids[low:high].tolist()
    for doc_id, text, *_ in rows:
        ids = [i for _, part in sorted(parts[doc_id].items()) for i in part]
        assert ids.pop() == end and encoding.decode(ids) == (text or "")
    assert token_matrices.token_matrix(none, path).count() == 0


def test_best_fit_takes_the_fullest_row():
    assert sorted(map(sorted, token_matrices.fit_decreasing([6, 5, 4, 3, 2], 10))) == [[0, 2], [1, 3, 4]]
    assert sorted(map(sorted, residual_packing.best_fit([6, 5, 4, 3, 2], 10))) == [[0, 2], [1, 3, 4]]


def test_resharding_moves_least(spark, docs, none, tmp_path):
    from pyspark.sql import functions as F

    many = spark.range(2_000).selectExpr("id AS doc_id", "repeat('x', cast(20 + id % 300 as int)) AS text", "if(id % 3 = 0, 0, id % 4) AS old")
    placed = resharding.resharded(many, F.col("old"), shards=4)
    got = placed.toPandas()
    sizes, before = got.groupby("shard")["size"].sum(), got.groupby("old_shard")["size"].sum()
    assert len(got) == 2_000 and sizes.max() - sizes.min() <= 330
    least = (before - before.sum() / 4).clip(lower=0).sum()
    assert got[got.shard != got.old_shard]["size"].sum() <= 1.02 * least
    assert all(sorted(x) == list(range(len(x))) for _, x in got.groupby("shard").slot)
    changed = resharding.rewrite_affected(many, placed, str(tmp_path / "new"))
    assert spark.read.parquet(str(tmp_path / "new")).count() == got.shard.isin(changed).sum()
    assert resharding.resharded(docs, F.lit(0), shards=3).count() == docs.count()
    assert resharding.resharded(none, F.lit(0), shards=3).count() == 0


def test_rewritten_shards_keep_every_row(spark, docs, tmp_path):
    """Also rows without a doc_id and repeated ones."""
    from pyspark.sql import functions as F

    placed = resharding.resharded(docs, F.lit(0), shards=3)
    resharding.rewrite_affected(docs, placed, str(tmp_path / "new"))
    written = spark.read.parquet(str(tmp_path / "new"), recursiveFileLookup=True).drop("slot")
    changed = placed.filter("shard != old_shard").count()
    assert changed and sorted(map(str, written.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))


def test_new_shards_of_other_number_and_capacity(spark):
    from pyspark.sql import functions as F

    many = spark.range(2_000).selectExpr("id AS doc_id", "repeat('x', cast(20 + id % 300 as int)) AS text")
    for shards, capacities in ((3, None), (9, None), (3, [1, 1, 2])):
        placed = resharding.resharded(many, F.col("doc_id") % 6, shards=shards, capacities=capacities).toPandas()
        sizes = placed.groupby("shard")["size"].sum()
        shares = np.array(capacities or [1] * shards)
        assert len(placed) == 2_000 and (abs(sizes - sizes.sum() * shares / shares.sum()) <= 330).all()


def test_rewriting_keeps_columns_of_any_name_and_kind(spark, tmp_path):
    from pyspark.sql import functions as F

    names = ["doc_id", "text", "copy", "places", "turn", "my col", "document"]
    docs = spark.range(60).selectExpr("id", "repeat('x', 9)", "'c'", "map('k', id)", "id", "7", "array(id)").toDF(*names)
    docs = docs.unionByName(docs.filter("doc_id < 5"))
    resharding.rewrite_affected(docs, resharding.resharded(docs, F.lit(0), shards=3), str(tmp_path / "new"))
    written = spark.read.parquet(str(tmp_path / "new"))
    assert sorted(map(str, written.select(*(f"`{n}`" for n in names)).collect())) == sorted(map(str, docs.collect()))
    assert written.select("shard", "slot").distinct().count() == 65


def test_cheapest_flow_prefers_cheap_routes():
    assert resharding.cheapest_flow([5, 5], [6, 4], [[1, 0], [0, 5]]) == [[1, 4], [5, 0]]


def test_fingerprints(docs, none, rows):
    unique = [r for r in rows[:-2]]
    got = {r.doc_id: r for r in spot_signatures.edit_resistance(docs.filter("doc_id IS NOT NULL").dropDuplicates()).collect()}
    order = sorted(unique, key=lambda r: -r[0])
    for i, (doc_id, text, *_) in enumerate(order):
        text, following = text or "", order[(i + 1) % len(order)][1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert got[doc_id].n_chars == len(text) and got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[3].codes == got[30].codes != got[4].codes and got[33].codes == []
    assert got[29].near_edited > 0.4 > got[29].near_next
    assert spot_signatures.edit_resistance(none).count() == 0 and spot_signatures.edit_resistance(docs).count() == len(rows)


@pytest.mark.parametrize("limit", [3, 500])
def test_sets_of_signatures_that_are_alike(spark, limit):
    """Against all pairs: families of edited sets of many sizes, with codes that most sets hold."""
    pick, sets = random.Random(8), set()
    for family in range(60):
        base = pick.sample(range(-(1 << 31), 1 << 31), pick.randrange(1, 90)) + list(range(pick.randrange(12)))
        for _ in range(pick.randrange(1, 14)):
            keep = [x for x in base if pick.random() > 0.1]
            sets.add(tuple(sorted({*keep, *pick.sample(range(1 << 30), len(base) // 15)})))
    sets = sorted(sets)
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and len({*a} & {*b}) >= 0.8 * len({*a} | {*b})
    ]
    root = list(range(len(sets)))
    for _ in sets:
        before = list(root)
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    table = spark.createDataFrame(list(enumerate(map(list, sets))), "id bigint, codes array<int>")
    got = {r.node: r.root for r in spot_signatures.alike(table, limit=limit).collect()}
    assert len(links) > 100 and got == {i: root[i] for i in {x for link in links for x in link}}


def test_classes_of_fingerprints(spark, docs, none):
    codes = spot_signatures.signatures(spot_signatures.text_of())
    prints = lambda d: spot_signatures.with_classes(d.select("doc_id", codes.alias("codes")))
    got = {(r.doc_id, r.class_id, r.class_size) for r in prints(docs).collect()}
    assert {(3, 3, 3), (30, 3, 3), (31, 3, 3), (None, 5, 2), (4, 4, 1), (33, 33, 3), (35, 33, 3)} <= got
    assert prints(docs).count() == docs.count() and prints(none).count() == 0


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("mail jo.doe@mail.example.com now", ["email jo.doe@mail.example.com"]),
        ("jo at example dot com", ["email jo at example dot com"]),
        ("jo (at) example [dot] com", ["email jo (at) example [dot] com"]),
        ("jо＠exаmple.com", ["email jо＠exаmple.com"]),
        ("call plus one five seven eight five five five one two three", ["phone plus one five seven eight five five five one two three"]),
        ("+1 (578) 555-6437 4918187128635271", ["phone +1 (578) 555-6437"]),
        ("4111 1111 1111 1111 and 4111 1111 1111 1112", ["card 4111 1111 1111 1111"]),
        ("10.0.0.255 or 10.0.0.256", ["ip 10.0.0.255"]),
        ("she looked at the dot on one of two doors", []),
        ("john at example.com", ["email john at example.com"]),
        ("jo { at } example.com", ["email jo { at } example.com"]),
        ("10[dot]0[dot]0[dot]1", ["ip 10[dot]0[dot]0[dot]1"]),
        ("8 dot 8 dot 8 dot 8", ["ip 8 dot 8 dot 8 dot 8"]),
        ("plus 1 5 7 8 5 5 5 1 2 3", ["phone plus 1 5 7 8 5 5 5 1 2 3"]),
        ("plus one fıve seven eight five five five one two three", ["phone plus one fıve seven eight five five five one two three"]),
        ("meet at 10.30 or at 3.5 percent, not @ noon dot", []),
        ("", []),
    ],
)
def test_identifiers(text, found):
    _, spans = identifiers.all_spans(text)
    assert [f"{kind} {text[start:end]}" for kind, start, end in spans] == found
    assert all(f.split(" ", 1)[1] not in identifiers.redacted(text, spans) for f in found)


def test_plain_identifiers_are_leftmost_matches():
    """Against the patterns applied one by one, on made-up scraps."""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    scraps = ["a", "b.", "@", "@x.yz", "_", "%", "1", "2 ", ".", "-", "12.3.4.5", "300.1.1.1", "é", " ", "\n"]
    pick = random.Random(6)
    for _ in range(20_000):
        text = "".join(pick.choices(scraps, k=pick.randrange(12)))
        expected = [("email", *m.span()) for m in email.finditer(text)]
        expected += [("ip", *m.span()) for m in ip.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
        assert [x for x in identifiers.plain_spans(text) if x[0] in ("email", "ip")] == expected, text


@pytest.mark.parametrize(
    ("text", "n"),
    [
        ("0123456789abcdef" * 60_000 + "@", 0),
        ("1" * 1_000_000 + ". x", 0),
        ("_" * 1_000_000 + " at example.com", 1),
        ("x dot " * 100_000 + "@", 0),
        (" " * 300_000 + "(at) b", 0),
        ("jo@ex.com " * 100_000 + "jo at example dot com", 100_001),
    ],
)
def test_long_runs_and_many_identifiers_take_seconds(text, n):
    start = time.process_time()
    assert len(identifiers.all_spans(text)[1]) == n
    assert time.process_time() - start < 20


def test_document_queries_read_whole_tables(spark, sf001):
    """Digests and counts of the identifier and toxicity queries, from the table's own rows."""
    rows = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    found = identifiers.document_identifiers(spark, sf001).collect()
    assert len(found) == len(rows)
    for r in found:
        spans = sorted(identifiers.plain_spans(rows[r.doc_id]), key=lambda x: (identifiers.KINDS.index(x[0]), x[1]))
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len([x for x in r.spans.split(",") if x])
    for r in toxicity.document_toxicity(spark, sf001).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.7)


def test_toxic_spans_of_words_that_lower_case_splits(spark):
    """An invented insult behind a letter that becomes two characters in lower case."""
    field = toxicity.Field(np.zeros(toxicity.BUCKETS), -6.0, np.zeros((2, 2)))
    field.weights[toxicity.feature_ids("zorkel")] = 6.0
    docs = spark.createDataFrame([(1, "İstanbul Zorkel door", 5)], ["doc_id", "text", "my col"])
    row = toxicity.toxic_scores(docs, field).first()
    assert [tuple(s) for s in row.toxic_spans] == [(9, 15)] and row.document["my col"] == 5
    assert identifiers.redacted_documents(docs).columns == docs.columns


def test_redaction_keeps_columns(docs, none):
    assert sorted(map(str, identifiers.redacted_documents(docs).collect())) == sorted(map(str, docs.collect()))
    assert identifiers.identifier_spans(none).count() == 0


def test_toxicity_finds_unseen_texts(spark, none):
    """Invented stems stand for insults."""
    text = lambda i, bad: f"{sentence(i, 40)} {'zorkel' + 'abcdefg'[i % 7] if bad else 'door'} {sentence(i + 1, 30)}"
    table = spark.createDataFrame([(i, text(i, i % 4 == 0)) for i in range(400)] + [(400, None), (401, "")], "doc_id bigint, text string")
    labels = spark.range(400).selectExpr("id AS doc_id", "cast(id % 4 = 0 as int) AS toxic")
    scores = toxicity.toxic_scores(table, toxicity.fit_on_labels(table, labels)).selectExpr("document.doc_id", "score", "predicted", "toxic_spans").collect()
    assert all(r.predicted == (r.doc_id % 4 == 0 and r.doc_id < 400) and 0 <= r.score <= 1 for r in scores)
    assert len(next(r for r in scores if r.doc_id == 4).toxic_spans) == 1
    unlabelled = toxicity.fit_on_labels(table, labels.limit(0))
    assert toxicity.toxic_scores(table, unlabelled).filter("predicted = 1").count() == 0
    assert toxicity.toxic_scores(none, unlabelled).count() == 0


def test_marginals_sum_over_all_taggings():
    emissions, moves = np.array([[0.3, -1.0, 2.0]]), np.array([[0.1, -0.4], [0.2, 0.9]])
    weights = {}
    for tags in np.ndindex(2, 2, 2):
        weights[tags] = np.exp(sum(e * t for e, t in zip(emissions[0], tags)) + moves[tags[0], tags[1]] + moves[tags[1], tags[2]])
    expected = [sum(w for t, w in weights.items() if t[i]) / sum(weights.values()) for i in range(3)]
    assert np.allclose(toxicity.marginals(emissions, moves)[0][0], expected)


def test_pipeline(spark, sf001):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, sf001)
    originals = spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()
    assert 0.7 * originals < packed.select("doc_id").distinct().count() < originals
    assert packed.filter("ids IS NULL OR octet_length(ids) != 4 * length").isEmpty()
