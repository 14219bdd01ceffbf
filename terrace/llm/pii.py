"""Personal data in texts, and the terms that give it away.

Patterns find the entities to protect: e-mail and IP addresses, payment card
and phone numbers. Taking these out is not enough where a word nearby always
goes with the same entity, as then the word tells which one it was. How much a
term reveals is estimated from the corpus. For a term ``t`` near an entity ``e``::

    disclosure = PMI(t; e) / IC(e),   IC(e) = -log2 p(e),   PMI(t; e) = log2 p(e | t) / p(e)

which is 1 when the term gives the entity away for certain and 0 when it tells
nothing. Terms above a threshold are taken out wherever they stand, also far
from the entity and in texts without it, as they would still tell what was
removed: they go when the disclosure is complete, else their class replaces
them: a name, a number, a code of letters and digits, or another word.

A term must have been seen near the entity in several different texts, so
copies of one text are not evidence.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from terrace.llm.sizes import broadcast_if_small
from terrace.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Words on either side of an entity that may give it away.
CONTEXT_WORDS = 8
MIN_DISCLOSURE = 0.9
MIN_TEXTS = 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match inside a run of digits would end like the one from the run's start, so only that is tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")
_NEAR_CHARS = 40 * CONTEXT_WORDS

_FOUND = (
    "entities array<struct<kind:string,start:int,end:int,value:string,digest:string,"
    "near:array<struct<term:string,start:int,end:int>>>>"
)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long words cost one look each."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of all personal data, by kind and then by place."""
    spans = [("email", *s) for s in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _outside(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether a place lies outside all of ``spans``."""
    spans = sorted(spans)
    starts, ends = [s for s, _ in spans], [0]
    for _, end in spans:
        ends.append(max(ends[-1], end))
    return lambda start, end: ends[bisect_right(starts, end - 1)] <= start


def _described(text: str | None) -> list[tuple]:
    """The entities of a text with their value, the text's digest and the words around them."""
    found, rows = find_entities(text or ""), []
    digest = hashlib.md5(text.encode()).hexdigest() if found else ""
    outside = _outside([(s, e) for _, s, e in found])
    for kind, start, end in found:
        left = max(0, start - _NEAR_CHARS)
        before = [(m[0].lower(), left + m.start(), left + m.end()) for m in _WORD.finditer(text[left:start])]
        after = [(m[0].lower(), end + m.start(), end + m.end()) for m in _WORD.finditer(text[end : end + _NEAR_CHARS])]
        near = before[-CONTEXT_WORDS:] + after[:CONTEXT_WORDS]
        near = [w for w in near if outside(*w[1:])]
        value = text[start:end].lower() if kind in ("email", "ip") else re.sub(r"[^0-9]", "", text[start:end])
        rows.append((kind, start, end, value, digest, near))
    return rows


def _entities(texts: pd.Series) -> pd.DataFrame:
    names = ("kind", "start", "end", "value", "digest", "near")
    terms = ("term", "start", "end")
    rows = [[dict(zip(names, (*e[:5], [dict(zip(terms, w)) for w in e[5]]))) for e in _described(t)] for t in texts]
    return pd.DataFrame({"entities": rows})


def _distinct_words(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def _term_places(texts: pd.Series, terms: pd.Series) -> pd.Series:
    """Every place of a text's telling terms outside its entities, with their disclosure."""

    def places(text: str, known: dict[str, float]) -> list[dict]:
        outside = _outside([(s, e) for _, s, e in find_entities(text)])
        return [
            {"start": m.start(), "end": m.end(), "kind": "term", "disclosure": known[m[0].lower()]}
            for m in _WORD.finditer(text)
            if m[0].lower() in known and outside(*m.span())
        ]

    return pd.Series([places(x, {t["term"]: t["disclosure"] for t in known}) for x, known in zip(texts, terms)], dtype=object)


def term_places(docs: DataFrame, revealing: DataFrame, text: str) -> DataFrame:
    """``print, terms``: the places of revealing terms (``term, disclosure``) in each distinct text that holds some."""
    texts = docs.select(F.md5(F.col(text).cast("binary")).alias("print"), F.col(text).alias("text"))
    held = texts.select("print", F.explode(_distinct_words("text")).alias("term")).join(revealing, "term").distinct()
    held = held.groupBy("print").agg(F.collect_list(F.struct("term", "disclosure")).alias("known"))
    places = F.pandas_udf(_term_places, "array<struct<start:int,end:int,kind:string,disclosure:double>>")
    found = texts.join(broadcast_if_small(held), "print").select("print", places("text", "known").alias("terms"))
    return found.groupBy("print").agg(F.first("terms").alias("terms"))


def disclosing_terms(
    mentions: DataFrame,
    docs: DataFrame,
    text: str,
    min_disclosure: float = MIN_DISCLOSURE,
    min_texts: int = MIN_TEXTS,
) -> DataFrame:
    """``value, term, disclosure`` for the terms that reveal an entity more than ``min_disclosure``.

    ``mentions`` has a row per entity mention (``row, value, digest, near``).
    Probabilities are shares of documents, over all of ``docs``; only terms
    seen near the entity in enough different texts are looked up there.
    """
    total = docs.count()
    held = mentions.groupBy("value").agg(F.count_distinct("row").alias("n_entity")).where(F.col("n_entity") < total)
    near = mentions.select("row", "value", "digest", F.explode(F.array_distinct(F.col("near")["term"])).alias("term"))
    pairs = near.groupBy("value", "term").agg(
        F.count_distinct("row").alias("n_both"), F.count_distinct("digest").alias("texts")
    )

    def disclosure(n_term: str) -> Column:
        mutual = F.log2(F.least(F.col("n_both") / F.col(n_term), F.lit(1.0)) * total / F.col("n_entity"))
        return mutual / F.log2(F.lit(total) / F.col("n_entity"))

    # A term is in at least as many documents as have it near an entity, which rules out all common words.
    near_any = near.groupBy("term").agg(F.count_distinct("row").alias("n_near"))
    pairs = pairs.where(F.col("texts") >= min_texts).join(near_any, "term").join(held, "value")
    pairs = pairs.where(disclosure("n_near") >= min_disclosure).checkpoint()
    if pairs.isEmpty():
        return pairs.select("value", "term", F.lit(0.0).alias("disclosure"))
    terms = broadcast_if_small(pairs.select("term").distinct())
    counts = docs.select(F.explode(_distinct_words(text)).alias("term")).join(terms, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    scored = pairs.join(counts, "term").select("value", "term", disclosure("n_term").alias("disclosure"))
    return scored.where(F.col("disclosure") >= min_disclosure)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans``: one row per row of ``docs``.

    A span has its ``kind`` (``email``, ``ip``, ``card``, ``phone`` or
    ``term``), ``start`` and ``end`` in code points, and ``disclosure`` (1 for
    entities). Spans are sorted by kind in this order, then by place. A null
    text holds none; repeated rows each get their row.
    """
    found = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.md5(F.col(text).cast("binary")).alias("print"),
        F.pandas_udf(_entities, _FOUND)(text)["entities"].alias("entities"),
    ).checkpoint()
    revealing = disclosing_terms(found.select("row", F.inline("entities")), docs, text)
    revealing = broadcast_if_small(revealing.groupBy("term").agg(F.max("disclosure").alias("disclosure")))
    terms = broadcast_if_small(term_places(docs, revealing, text))
    as_span = lambda s, kind, sure: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"), sure.alias("disclosure"))
    entities = F.transform("entities", lambda s: as_span(s, s["kind"], F.lit(1.0)))
    revealed = F.coalesce(F.transform("terms", lambda s: as_span(s, s["kind"], s["disclosure"])), F.array())
    return found.join(terms, "print", "left").select("doc_id", F.concat(entities, revealed).alias("spans"))


def _class_of(term: str) -> str:
    """What a telling term is, by its form."""
    if term.isdigit():
        return "number"
    if any(map(str.isdigit, term)):
        return "code"
    return "name" if term[:1].isupper() else "word"


def _sanitized(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def clean(text: str | None, found: list[dict] | None) -> str | None:
        out, at = [], 0
        for s in sorted(found if found is not None else [], key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= at:
                kind = _class_of(text[s["start"] : s["end"]]) if s["kind"] == "term" else s["kind"]
                gone = s["kind"] == "term" and s["disclosure"] >= 1
                out += [text[at : s["start"]], "" if gone else f"[{kind.upper()}]"]
            at = max(at, s["end"])
        return None if text is None else "".join(out) + text[at:]

    return pd.Series([clean(t, s) for t, s in zip(texts, spans)], dtype=object)


def sanitized(text: Column | str, spans: Column | str) -> Column:
    """A text with its entities and telling terms replaced by their class; terms of full disclosure are removed."""
    return F.pandas_udf(_sanitized, StringType())(text, spans)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts per kind, all spans, and a digest of those without terms."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    entities = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id",
        *[count(k) for k in KINDS],
        F.sha2(_listed(entities).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
