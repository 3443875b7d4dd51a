"""Document fingerprints from spot signatures, and classes of documents that are alike by them.

A spot is a common word; its signature is that word with the next two content words.  Common
words are spread evenly over running text and hardly occur in menus or boilerplate, so the set
of signatures identifies the text itself.  Two fingerprints are compared by the Jaccard
similarity of their sets, which cannot exceed the ratio of the sets' lengths.

To find all similar pairs, sets are partitioned by length so that similar ones lie in the same
or in neighbouring partitions.  There they meet under their rarest shared signatures.  First
each set is compared with a few leaders, which joins large groups at once.  Then only sets that
are still in different groups are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainkit.llm.common import documents, stored, text_of
from retainkit.llm.components import components

#: Common words of English, German, French and Spanish.
COMMON = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das den der die ein eine es im ist mit nicht sich und von zu "
    "au avec dans de des du en est et la le les par pas pour que qui un une "
    "con del el las los para por se su y"
).split()
#: The same as a pattern, grouped by first letter: most words then fail after one comparison.
STOP = "|".join(f"{first}(?:{'|'.join(w[1:] for w in COMMON if w[0] == first)})" for first in sorted({w[0] for w in COMMON}))
#: A common word and all words up to the second content word, looked ahead: spots may overlap.
SPOT = rf"(?<= )(?=((?:{STOP}) (?:(?:{STOP}) )*+[^ ]++ (?:(?:{STOP}) )*+[^ ]++ ))"
#: Common words after the spot's own.
SKIPPED = rf"(?<= )(?:(?:{STOP}) )++"
#: Shifts unsigned 32-bit codes into the range of an int, in the same order.
SIGNED = 1 << 31


def signatures(text: Column) -> Column:
    """Sorted distinct 32-bit codes of a text's signatures; empty for a text without words.

    Letter case, punctuation and white space don't count.  The start of a text is a spot too, so
    a short text without common words has a signature.
    """
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    spots = F.transform(F.regexp_extract_all(words, F.lit(SPOT)), lambda x: F.regexp_replace(x, SKIPPED, ""))
    start = F.when(F.length(words) > 2, F.concat(F.lit("^"), F.substring_index(words, " ", 3)))
    codes = F.transform(F.array_compact(F.array_append(spots, start)), lambda x: (F.crc32(x.cast("binary")) - SIGNED).cast("int"))
    return F.sort_array(F.array_distinct(codes))


def fingerprint(codes: Column) -> Column:
    """Signature codes as eight hexadecimal digits each, joined by commas."""
    return F.array_join(F.transform(codes, lambda x: F.lpad(F.lower(F.hex(x + F.lit(SIGNED))), 8, "0")), ",")


def likeness(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two code sets; 0 where the lengths alone rule out ``at_least``.

    Equal sets have 1, also two empty ones.
    """
    shorter, longer = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    common = F.size(F.array_intersect(left, right))
    return (
        F.when(left == right, F.lit(1.0))
        .when((shorter == 0) | (shorter < longer * at_least), F.lit(0.0))
        .otherwise(common / (shorter + longer - common))
    )


def meeting_places(sets: DataFrame, at_least: float) -> DataFrame:
    """Signatures under which every two similar sets meet: id, n, code, part and home.

    ``sets`` has id and codes.  Codes are hashes, so the first ones of a set are a random part of
    it.  Two similar sets must share many of these; a set that shares fewer with any others has
    no partner.  Of the rest only the rarest are kept, as many as are needed for one to be common
    to both sets.  ``part`` is the partition by length: each set is at home in its own and a
    guest in the next one.
    """
    upward = lambda share: F.ceil(F.col("n") * share - 1e-9).cast("int")
    extra = (1 - at_least) * at_least
    counted = sets.select("id", "codes", F.size("codes").alias("n")).filter("n > 0")
    tested = counted.withColumn("tested", F.col("n") - upward(at_least) + upward(extra)).withColumn("needed", upward(extra * at_least))
    rows = tested.select("id", "n", "tested", "needed", F.explode(F.slice("codes", F.lit(1), F.col("tested"))).alias("code"))
    shared = rows.groupBy("code").agg(F.count("*").alias("sets")).filter("sets > 1")
    by_rarity = F.array_sort(F.collect_list(F.struct("sets", "code")))
    found = rows.join(shared, "code").groupBy("id", "n", "needed").agg(by_rarity.alias("shared")).filter(F.size("shared") >= F.col("needed"))
    part = F.floor(F.log(F.col("n").cast("double")) / -math.log(at_least)).cast("int")
    return (
        found.withColumn("place", F.explode(F.slice("shared", F.lit(1), F.size("shared") - F.col("needed") + 1)))
        .withColumn("seat", F.explode(F.array(F.struct(part.alias("part"), F.lit(True).alias("home")), F.struct((part + 1).alias("part"), F.lit(False).alias("home")))))
        .select("id", "n", "place.code", "seat.part", "seat.home")
    )


def parities(codes: str) -> Column:
    """Four 64-bit words that tell, for 256 classes of codes, whether a set has an odd number of each.

    The words of two sets differ in at most as many bits as the sets differ in codes.
    """
    return F.expr(f"transform(sequence(0, 3), w -> aggregate(filter({codes}, x -> (x & 3) = w), 0L, (bits, x) -> bits ^ shiftleft(1L, (x >> 2) & 63)))")


def similar_pairs(pairs: DataFrame, sets: DataFrame, at_least: float) -> DataFrame:
    """Those of the ``pairs`` (a, b) of set ids whose likeness is ``at_least`` so much."""
    pairs = stored(pairs)
    # Only the codes of sets in a pair travel.
    paired = stored(sets.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi"))
    left, right = (paired.select(F.col("id").alias(c), F.col("codes").alias(f"{c}_codes")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").filter(likeness(F.col("a_codes"), F.col("b_codes"), at_least) >= at_least).select("a", "b")


def alike(sets: DataFrame, at_least: float = 0.8, leaders: int = 4, limit: int = 500) -> DataFrame:
    """node and root (smallest id of the group) for all sets linked to another one.

    ``sets`` has id and codes, each set once.  Sets are linked if their likeness is ``at_least``
    so much; groups are what links connect.  Signatures that over ``limit`` sets share are
    split, so that no task gets all pairs of one.
    """
    met = stored(meeting_places(sets, at_least))
    lead = F.min_by("id", F.xxhash64("id", F.pmod("code", F.lit(leaders))))
    led = met.join(met.groupBy("code", "part").agg(lead.alias("b")), ["code", "part"])
    links = stored(similar_pairs(led.filter("id != b").select(F.col("id").alias("a"), "b").distinct(), sets, at_least))
    groups = components(links)
    known = sets.select("id", parities("codes").alias("bits")).join(groups.withColumnRenamed("node", "id"), "id", "left")
    grouped = met.join(known.withColumn("root", F.coalesce("root", "id")), "id")
    sizes = grouped.groupBy("code", "part").agg(F.count("*").alias("rows"), F.min("root").alias("least"), F.max("root").alias("most"))
    blocks = F.ceil(F.col("rows") / limit).cast("int")
    apart = stored(grouped.join(sizes.filter("least != most").select("code", "part", blocks.alias("blocks")), ["code", "part"]))
    left = apart.filter("home").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("l")
    right = apart.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).alias("r")
    close = F.expr(f"l.root != r.root AND (l.id < r.id OR NOT r.home) AND least(l.n, r.n) >= greatest(l.n, r.n) * {at_least}")
    # Two sets this much alike differ in at most this share of both their codes.
    differing = " + ".join(f"bit_count(l.bits[{w}] ^ r.bits[{w}])" for w in range(4))
    close &= F.expr(f"{differing} <= (l.n + r.n) * {(1 - at_least) / (1 + at_least)} + 1e-6")
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("code", "part", "block")]
    pairs = left.join(right, [*same, close]).select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct()
    return components(links.unionByName(similar_pairs(pairs, sets, at_least)))


def with_classes(prints: DataFrame, at_least: float = 0.8) -> DataFrame:
    """``prints`` (a stored table with doc_id and codes) with class_id and class_size.

    A class holds the documents that links between fingerprints connect; ``class_id`` is its
    smallest doc_id, null only where no document of the class has one.  Documents without words
    are one class.
    """
    keyed = prints.withColumn("print_key", F.unhex(F.md5(F.array_join("codes", ","))))
    once = keyed.groupBy("print_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.any_value("codes").alias("codes"))
    sets = stored(once.withColumn("id", F.monotonically_increasing_id()))
    rooted = sets.select("id", "print_key", "first", "copies").join(alike(sets.select("id", "codes"), at_least).withColumnRenamed("node", "id"), "id", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "id"))
    classes = rooted.groupBy("root").agg(F.min("first").alias("class_id"), F.sum("copies").alias("class_size"))
    return keyed.join(rooted.join(classes, "root").select("print_key", "class_id", "class_size"), "print_key").drop("print_key")


def with_next(docs: DataFrame, columns: list[str], derived: dict[str, Column], bucket_rows: int = 500, most_buckets: int = 50_000) -> DataFrame:
    """``docs`` with ``derived`` columns, and next_<column>: the value in the next row by descending doc_id.

    After the last row comes the first.  Rows without a doc_id come last; rows that repeat one
    follow each other.  The table is dealt into ranges of doc_id once, and the first row of each
    range also goes to the range before it, so no task orders more than a range.  Derived columns
    are computed after that exchange and don't take part in it.
    """
    place = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    keyed = docs.withColumn("place", place)
    n, bounds = keyed.agg(F.count("*"), F.percentile_approx("place", [i / 100 for i in range(101)], 1_000)).first()
    if not n:
        return docs.withColumns(derived).withColumns({f"next_{c}": F.col(c) for c in [*columns, *derived]})
    steps = sorted(set(bounds))
    fine = max(1, min(most_buckets, n // bucket_rows) // len(steps))
    # Ranges between percentiles hold about as many rows each and are cut evenly further.
    edges = F.array(*map(F.lit, steps))
    above = F.greatest(F.size(F.filter(edges, lambda x: x <= F.col("place"))), F.lit(1))
    low, high = F.element_at(edges, above).cast("double"), F.element_at(edges, F.least(above + 1, F.lit(len(steps)))).cast("double")
    share = F.when(high > low, (F.col("place") - low) / (high - low)).otherwise(0.0)
    keyed = keyed.withColumn("bucket", (above * fine + F.least(F.greatest(F.floor(share * fine), F.lit(0)), F.lit(fine - 1))).cast("int"))
    # At most most_buckets rows (and 101): the first row of each range, and the range before it.
    firsts = sorted(tuple(r) for r in keyed.groupBy("bucket").agg(F.max("place")).collect())
    guests = [(first, firsts[(i + 1) % len(firsts)][0]) for i, (_, first) in enumerate(firsts)]
    visits = F.broadcast(docs.sparkSession.createDataFrame(guests, "place bigint, visited int"))
    home, visit = F.struct("bucket", F.lit(False).alias("guest")), F.struct(F.col("visited").alias("bucket"), F.lit(True).alias("guest"))
    rows = keyed.join(visits, "place", "left").withColumn("seat", F.explode(F.when(F.col("visited").isNull(), F.array(home)).otherwise(F.array(home, visit))))
    order = Window.partitionBy("seat.bucket").orderBy("seat.guest", F.desc("place"), *columns[:1])
    ranges = rows.repartition("seat.bucket").withColumns(derived)
    following = ranges.withColumns({f"next_{c}": F.lead(c).over(order) for c in [*columns, *derived]})
    return following.filter("not seat.guest").drop("place", "bucket", "visited", "seat")


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How fingerprints react when a third of a text is exchanged.

    Each text's last third (rounded down) is replaced by as much of the start of the next
    document, by descending doc_id.  Returns doc_id, n_chars, edited_sha256, codes, edited_codes,
    near_edited (likeness of the text to its edited form) and near_next (to the next document).
    Missing texts count as empty and have no codes.
    """
    texts = docs.select("doc_id", text_of().alias("text"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - third).cast("int")), F.substring("next_text", F.lit(1), third))
    return (
        with_next(texts, ["text"], {"codes": signatures(F.col("text"))})
        .withColumn("n_chars", F.char_length("text").cast("bigint"))
        .withColumn("edited", edited)
        .withColumn("edited_codes", signatures(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            "codes",
            "edited_codes",
            likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
            likeness(F.col("codes"), F.col("next_codes")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms, and the class of each document."""
    return with_classes(stored(edit_resistance(documents(spark, folder)))).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("codes")).alias("fingerprint"),
        fingerprint(F.col("edited_codes")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        "class_id",
        "class_size",
    )
