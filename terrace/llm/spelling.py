"""Spelling variants of words, found by rotating them.

A word is marked with a terminator and written in all its rotations
(``word#``, ``ord#w``, ``rd#wo``, ...). Whatever character is edited, one
rotation has it at its end, so two words that differ there alone agree on all
that comes before: a replaced character leaves two rotations with the same
beginning, and a left-out one makes the beginning a whole rotation of the
shorter word. Sorting the rotations by that beginning brings the neighbours
together, and a scan over each group tells every word how many neighbours it
has there and which of them is the most frequent. A group holds one word for
each letter that can stand at one place, so it stays small however many words
there are.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.sources.tables import read_table

MIN_CHARS = 5
MIN_COUNT = 3
# A word is a variant of a neighbour at least this many times as frequent.
MIN_RATIO = 2
# One in so many spellings of a document loses a letter.
DROP_ONE_IN = 97

_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_END = "#"
# Words counted in a task before they are passed on.
_HELD_WORDS = 500_000


def _spelled(mark: int, word: str) -> str:
    """The word as its document spells it: some lose the letter that the checksum points at."""
    checksum = zlib.crc32(word.encode(), mark)
    if checksum % DROP_ONE_IN:
        return word
    at = checksum % len(word)
    return word[:at] + word[at + 1 :]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()

    def passed_on() -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts), "n": list(counts.values())}).astype({"n": "int64"})

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            mark = zlib.crc32(f"{doc_id}:".encode())
            for word, n in Counter(_WORD.findall(text)).items():
                spelled = _spelled(mark, word.lower() if word.isascii() else word.translate(_LOWER))
                if len(spelled) >= MIN_CHARS:
                    counts[spelled] += n
            if len(counts) > _HELD_WORDS:
                yield passed_on()
                counts.clear()
    if counts:
        yield passed_on()


def spelled_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``word, n``: words of at least five letters as the documents spell them, with at least three occurrences overall.

    Words are runs of ASCII and Latin-1 letters, A to Z in lower case. As
    clean text has few misspellings to measure against, one in 97 spellings
    loses a letter, chosen by a checksum of the id and the word. A null text
    has no words; a null id counts as an empty one.
    """
    known = docs.select(
        F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    words = known.mapInPandas(_count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _rotations() -> Column:
    """Each rotation of ``word`` as the part that an edit leaves (``rest``) and its role there.

    ``edited`` rotations end in the character that is replaced or left out.
    Of equal letters in a row, leaving out any gives the same word, so only the
    first may count as left out (``may_drop``). The others are whole words, to
    which a letter is added.
    """
    places = F.sequence(F.lit(1), F.length("word"))
    at = lambda start, length: F.substring(F.col("word"), start, length)
    edited = F.transform(
        places,
        lambda i: F.struct(
            F.concat(at(i + 1, F.length("word")), F.lit(_END), at(F.lit(1), i - 1)).alias("rest"),
            F.lit(True).alias("edited"),
            ((i == 1) | (at(i, F.lit(1)) != at(i - 1, F.lit(1)))).alias("may_drop"),
        ),
    )
    whole = F.transform(
        F.sequence(F.lit(0), F.length("word")),
        lambda i: F.struct(
            F.concat(at(i + 1, F.length("word")), F.lit(_END), at(F.lit(1), i)).alias("rest"),
            F.lit(False).alias("edited"),
            F.lit(False).alias("may_drop"),
        ),
    )
    return F.concat(edited, whole)


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, best``: for words (``word, n``) with others one edit away, how many, and the most frequent.

    ``best`` holds that word as ``word`` and its count, negative, as ``rank``;
    of equally frequent ones it is the first in code-point order.
    """
    rows = words.select("word", "n", F.inline(_rotations()))
    # Edited rotations first, the most frequent word leading; the one whole word, if any, comes last.
    group = Window.partitionBy("rest").orderBy(F.desc("edited"), F.desc("n"), "word")
    whole_group = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    me = F.struct((-F.col("n")).alias("rank"), "word")
    first_with = lambda role: F.first(F.when(role, me), ignorenulls=True).over(whole_group)
    scanned = rows.select(
        "word",
        "edited",
        "may_drop",
        F.row_number().over(group).alias("place"),
        first_with(F.col("edited")).alias("most"),
        F.nth_value(F.when(F.col("edited"), me), 2).over(whole_group).alias("second"),
        first_with(F.col("may_drop")).alias("longer"),
        first_with(~F.col("edited")).alias("shorter"),
        F.count_if("edited").over(whole_group).alias("n_edited"),
        F.count_if("may_drop").over(whole_group).alias("n_longer"),
    )
    other = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("most"))
    shorter = F.when(F.col("may_drop"), F.col("shorter"))
    found = scanned.select(
        "word",
        F.when(F.col("edited"), F.col("n_edited") - 1 + shorter.isNotNull().cast("long"))
        .otherwise(F.col("n_longer"))
        .alias("n_near"),
        F.when(F.col("edited"), F.least(other, shorter)).otherwise(F.col("longer")).alias("best"),
    )
    return found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _followed(links: DataFrame) -> DataFrame:
    """``word, root`` for links ``word, form``: each round doubles the number of links followed."""
    roots = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if further.where("next IS NOT NULL").isEmpty():
            return roots
        roots = further.select("word", "root")


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: one row per row of ``words`` (distinct ``word``, with its count ``n``).

    ``form`` is the most frequent word one edit away, if it is at least twice as
    frequent; ``root`` is the last word reached from form to form, or the word
    itself. An edit inserts, leaves out or replaces one character. An empty
    table gives an empty result.
    """
    words = words.select("word", "n").checkpoint()
    form = F.when(-F.col("best.rank") >= MIN_RATIO * F.col("n"), F.col("best"))
    near = words.join(neighbours(words), "word", "left").select("word", "n", "n_near", form.alias("form")).checkpoint()
    roots = _followed(near.where("form IS NOT NULL").select("word", "form.word").toDF("word", "form"))
    return near.join(roots, "word", "left").select(
        "word",
        F.col("form.word").alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-F.col("form.rank")).alias("form_n"),
    )


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of the ``documents`` table."""
    return spelling_variants(spelled_words(read_table(spark, folder, "documents")))
