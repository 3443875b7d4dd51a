"""Personal identifiers in texts, also disguised ones, with exact source positions.

A chain of transducers rewrites a copy of the text: look-alike letters become Latin ones,
"(at)" and "dot" become signs, spelled digits become figures.  Each rewritten character keeps
the source span it came from.  Identifiers found in the copy are mapped back through these
spans, so what is reported (and redacted) are characters of the original text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.llm.common import documents, map_batches, text_of

KINDS = ("email", "ip", "card", "phone")
# Patterns never start inside a run of characters they have already read, so that time grows with
# a text's length alone, also in very long runs.
MAILBOX = frozenset(ascii_letters + digits + "._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A phone number that runs on into another number.
PHONE_IN_RUN = re.compile(r"\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])")

#: Cyrillic and Greek letters that look like Latin ones, and the Latin ones.
LOOK_ALIKES = str.maketrans("ıİаеорсухіјѕАВЕКМНОРСТХІЈЅαοιυνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "iIaeopcyxijsABEKMHOPCTXIJSaoiuvABEZHIKMNOPTYX")
INVISIBLE = "­​‌‍⁠﻿"
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
DIGIT = f"(?:{'|'.join(DIGITS)}|[0-9])"
SPELLED = re.compile(rf"\b(?:plus\s+)?{DIGIT}(?:(?:[\s-]+|\s+(?:dot|point)\s+){DIGIT})+\b", re.IGNORECASE)
#: In every match of SPELLED without a digit word.
FIGURE_PAIR = re.compile(r"[0-9](?:[\s-]+|\s+(?:dot|point)\s+)[0-9]", re.IGNORECASE)
IN_SPELLED = re.compile(rf"\s*\b(dot|point)\b\s*|\b(plus)\s+|\b({'|'.join(DIGITS)})\b|[\s-]+", re.IGNORECASE)
BRACKETED = re.compile(r"(?:(?<!\s)\s+)?[\[({<]\s*(?:(at|@)|(?:dot|point|punkt|punto|\.))\s*[\])}>]\s*", re.IGNORECASE)
#: In every match of BRACKETED.
IN_BRACKETS = re.compile(r"[\[({<]\s*(?:at|@|dot|point|punkt|punto|\.)\s*[\])}>]", re.IGNORECASE)
#: A host behind "at".  It has a label of letters, unlike the time or amount in "at 10.30".
HOST_AHEAD = r"(?!(?:the|a|an|this|that|my|your|our)\b)(?=[\w-]+(?:(?:\s+dot\s+|\.)[\w-]+)*?(?:\s+dot\s+|\.)[^\W\d_]{2})"
SPOKEN = re.compile(rf"[\w.%+-]++(?:\s+dot\s+[\w%+-]+){{0,20}}(?:\s+at\s+{HOST_AHEAD}|@)[\w-]+(?:(?:\s+dot\s+|\.)[\w-]+)+", re.IGNORECASE)
SPOKEN_START = re.compile(r"(?<![\w.%+-])" + SPOKEN.pattern, re.IGNORECASE)
#: In lower case, in every match of SPOKEN that has "at" for the sign.
AT_HOST = re.compile(rf"at(?<=\sat)\s+{HOST_AHEAD}")
IN_SPOKEN = re.compile(r"(?<!\s)\s+(?:(at)|dot)\s+", re.IGNORECASE)

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def figures(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))
    if kind == "card":
        return 13 <= len(d := figures(text)) <= 19 and passes_luhn(d)
    return kind == "email" or 9 <= len(figures(text)) <= 15


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses, found from each sign outwards."""
    end, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        if host := MAIL_HOST.match(text, sign + 1):
            while start > end and text[start - 1] in MAILBOX:
                start -= 1
        if start < sign:
            end = host.end()
            yield start, end
        sign = text.find("@", max(sign + 1, end))


def plain_spans(text: str) -> list[Span]:
    """Undisguised identifiers: leftmost matches of each kind, those that fail its test dropped."""
    found: list[Span] = [("email", start, end) for start, end in addresses(text)]
    for kind, pattern, sign in zip(KINDS[1:], (IP, CARD, PHONE), "..+"):
        if kind == "card" or sign in text:
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def spoken_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Addresses with words for their signs, each as far left as it goes."""
    match = SPOKEN_START.search(text)
    while match:
        yield match.span()
        # what is left of a run behind a match may start the next one
        match = SPOKEN.match(text, match.end()) or SPOKEN_START.search(text, match.end())


class Rewriting:
    """A text under rewriting; ``source[i]`` is where its i-th character started and ended.

    ``source`` is None as long as nothing has been replaced.
    """

    def __init__(self, text: str):
        self.text = text
        self.source: list[tuple[int, int]] | None = None

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return (self.source[start][0], self.source[end - 1][1]) if self.source else (start, end)

    def replace(self, pattern: re.Pattern, output: Callable[[re.Match], str]) -> None:
        """Put ``output`` in place of each match; its characters stand for the whole match."""
        parts, source, at = [], [], 0
        for match in pattern.finditer(self.text):
            new = output(match)
            if match.end() == match.start() or new == match[0]:
                continue
            if self.source is None:
                self.source = [(i, i + 1) for i in range(len(self.text))]
            parts += [self.text[at : match.start()], new]
            whole = self.source[match.start()][0], self.source[match.end() - 1][1]
            source += self.source[at : match.start()] + [whole] * len(new)
            at = match.end()
        if at:
            self.text = "".join(parts) + self.text[at:]
            self.source = source + self.source[at:]

    def within(self, inside: Iterable[tuple[int, int]], inner: re.Pattern, output: Callable[[re.Match], str]) -> None:
        """Rewrite only those ``inner`` matches that lie in one of the spans ``inside``."""
        spots = iter(list(inside))
        start, end = next(spots, (len(self.text), len(self.text)))

        def only_inside(match: re.Match) -> str:
            nonlocal start, end
            while match.start() >= end and end < len(self.text):
                start, end = next(spots, (len(self.text), len(self.text)))
            return output(match) if start <= match.start() and match.end() <= end else match[0]

        self.replace(inner, only_inside)


def latin(match: re.Match) -> str:
    char = match[0]
    return "" if char in INVISIBLE else unicodedata.normalize("NFKC", char).translate(LOOK_ALIKES)


def spelled_out(match: re.Match) -> str:
    dot, plus, digit = match.groups()
    return "." if dot else "+" if plus else DIGITS[digit.lower()] if digit else ""


#: Characters that can stand for another: look-alikes, full width and mathematical forms.
FOREIGN = re.compile("[ıİſ\u212a­Ͱ-ϿЀ-ӿ​-‍⁠﻿！-～\U0001d400-\U0001d7ff]")


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that appear once disguises are undone and that touch no plain one."""
    copy = Rewriting(text)
    if not text.isascii():
        copy.replace(FOREIGN, latin)
    lower = copy.text.lower()
    # The patterns are slow, so each runs only where a part that all its matches have is found.
    if IN_BRACKETS.search(copy.text):
        copy.replace(BRACKETED, lambda m: "@" if m[1] else ".")
        lower = copy.text.lower()
    if "@" in lower and "dot" in lower or AT_HOST.search(lower):
        copy.within(spoken_addresses(copy.text), IN_SPOKEN, lambda m: "@" if m[1] else ".")
        lower = copy.text.lower()
    if (any(x in lower for x in DIGITS) or FIGURE_PAIR.search(lower)) and SPELLED.search(copy.text):
        copy.within((m.span() for m in SPELLED.finditer(copy.text)), IN_SPELLED, spelled_out)
    found = plain_spans(copy.text) if copy.text != text else []
    if "+" in copy.text:
        found += [("phone", m.start(), m.end()) for m in PHONE_IN_RUN.finditer(copy.text) if valid("phone", m[0])]
    if not found:
        return []
    taken, new = bytearray(len(text)), []
    for _, start, end in plain:
        taken[start:end] = b"x" * (end - start)
    for kind, *place in found:
        start, end = copy.source_span(*place)
        if taken.find(b"x", start, end) < 0:
            taken[start:end] = b"x" * (end - start)
            new.append((kind, start, end))
    return new


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans, and all spans by kind and start."""
    plain = plain_spans(text)
    both = plain + disguised_spans(text, plain)
    return plain, sorted(both, key=lambda x: (KINDS.index(x[0]), x[1]))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with a tag such as [EMAIL] for each identifier; overlapping ones share the first's."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def identifier_spans(docs: DataFrame) -> DataFrame:
    """doc_id, plain and spans per document, each as ``kind:start:end`` joined by commas.

    Positions count characters, the end is exclusive.  Missing and empty texts have none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(x) for x in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array([_written(x) for x, _ in found], pa.string()), pa.array([_written(x) for _, x in found], pa.string())], ["doc_id", "plain", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", text_of().alias("text")), find, f"doc_id {id_type}, plain string, spans string")


def redacted_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with tags in place of identifiers; a missing text stays missing."""

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x if x is None else redacted(x, all_spans(x)[1]) for x in batch["text"].to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return map_batches(docs, redact, docs.schema)


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers in every document: number by kind, digest of the plain ones, all spans."""
    count = lambda kind: F.regexp_count("spans", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}")
    return identifier_spans(documents(spark, folder)).select("doc_id", *map(count, KINDS), F.sha2("plain", 256).alias("base_sha256"), "spans")
