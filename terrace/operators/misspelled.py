"""Hashtags that misspell a vocabulary tag, found by leaving letters out.

Two words within ``n`` edits have a form in common that leaves out at most
``n`` characters of each. So both sides write down all such forms and meet in
an equi-join on them; only pairs that meet have their edit distance computed.
The work grows with the number of distinct hashtags, not with hashtags times
vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.tags import Vocabulary, any_hashtags

MAX_EDITS = 2


def _shortened(word: str, letters: int) -> Column:
    """All distinct forms of ``word`` that leave out up to so many characters."""
    forms = last = F.array(F.col(word))
    for _ in range(letters):
        drop_one = lambda w: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(w)), lambda i: i > 0),
            lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))),
        )
        last = F.array_distinct(F.flatten(F.transform(last, drop_one)))
        forms = F.concat(forms, last)
    return F.array_distinct(forms)


def nearest_tags(hashtags: DataFrame, vocabulary: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``hashtag, team, edits``: the team that each distinct ``hashtag`` (lowercase, with '#') means.

    ``vocabulary`` has the columns ``tag, team``. A hashtag means the team of
    the one tag nearest to it within ``max_edits`` inserted, left out or
    replaced characters; where two tags are equally near, it means none.
    """
    tags = vocabulary.select(F.lower("tag").alias("tag"), "team")
    lengths = tags.agg(F.min(F.length("tag")), F.max(F.length("tag"))).first()
    if lengths[0] is None:
        return hashtags.select("hashtag", F.lit("").alias("team"), F.lit(0).alias("edits")).limit(0)
    word = F.substring("hashtag", 2, 1 << 30)
    # A word much longer than all tags has very many forms and can't be near any.
    words = hashtags.select(word.alias("word")).where(
        F.length("word").between(lengths[0] - max_edits, lengths[1] + max_edits)
    )
    met = words.select("word", F.explode(_shortened("word", max_edits)).alias("form")).join(
        tags.select("tag", "team", F.explode(_shortened("tag", max_edits)).alias("form")), "form"
    )
    edits = met.select("word", "tag", "team").distinct().withColumn("edits", F.levenshtein("word", "tag"))
    near = edits.where(F.col("edits") <= max_edits).groupBy("word", "edits").agg(
        F.count(F.lit(1)).alias("n"), F.min("team").alias("team")
    )
    best = near.groupBy("word").agg(F.min(F.struct("edits", "n", "team")).alias("best")).where("best.n = 1")
    return best.select(F.concat(F.lit("#"), "word").alias("hashtag"), "best.team", "best.edits")


def corrected_tags(
    posts: DataFrame, vocab: Vocabulary, vocabulary: DataFrame, text: str = "text", max_edits: int = MAX_EDITS
) -> DataFrame:
    """``hashtag, team, edits, posts``: posts without a vocabulary tag, by the first hashtag that misspells one.

    Posts are first counted by the hashtags they hold, so each such list is
    corrected once however many posts share it.
    """
    untagged = posts.where(~vocab.has_tag(text)).select(F.array_distinct(any_hashtags(text)).alias("held"))
    lists = untagged.where(F.size("held") > 0).groupBy("held").agg(F.count(F.lit(1)).alias("posts")).checkpoint()
    places = lists.select("held", "posts", F.posexplode("held").alias("place", "hashtag"))
    meant = nearest_tags(places.select("hashtag").distinct(), vocabulary, max_edits)
    first = places.join(meant, "hashtag").groupBy("held", "posts").agg(
        F.min(F.struct("place", "hashtag", "team", "edits")).alias("first")
    )
    return first.groupBy("first.hashtag", "first.team", "first.edits").agg(F.sum("posts").alias("posts"))
