"""Hashtag matching against a team vocabulary.

A vocabulary hashtag *occurs* in a text where '#' plus a tag appears, ignoring
ASCII case, with no ASCII letter, digit or underscore directly before the '#'
or directly after the tag. Tags are ASCII, so at any position at most one tag
can stand as a whole word: of the prefix pair ``#brenn`` / ``#brennlow`` only
the full run of word characters can be followed by a boundary.

The vocabulary is a small table that does not grow with the posts. It is read
once and compiled into one case-insensitive alternation (matched by the
JVM regex engine, never through a SQL string literal, so ``\\w``-style escapes
cannot be mangled) and one literal tag-to-team map. Both are constants inside
the plan: no join, no shuffle, and the expressions stay in generated code.
:func:`terrace.operators.mentions.mention_counts_by_join` matches the same tags
by a join with the vocabulary table instead.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that may not touch a hashtag on either side.
WORD_CHAR = "A-Za-z0-9_"

# Any hashtag, in or out of the vocabulary: '#' and a maximal run of word characters,
# not preceded by a word character.
ANY_HASHTAG = rf"(?<![{WORD_CHAR}])#[{WORD_CHAR}]+"


@dataclass(frozen=True)
class Vocabulary:
    """Tag-to-team vocabulary compiled into plan constants.

    ``tags`` are lowercase tags without '#'; ``teams`` the display names in the
    same order; ``countries`` the teams' country codes (may be empty strings).
    """

    tags: tuple[str, ...]
    teams: tuple[str, ...]
    countries: tuple[str, ...] = ()

    @classmethod
    def from_table(
        cls,
        teams: DataFrame,
        tag_col: str = "tag",
        team_col: str = "team",
        country_col: str | None = "country",
    ) -> "Vocabulary":
        """Read a ``(tag, team[, country])`` table ."""
        cols = [F.lower(F.col(tag_col)).alias("tag"), F.col(team_col).alias("team")]
        if country_col:
            cols.append(F.col(country_col).alias("country"))
        rows = teams.select(*cols).where(F.col(tag_col).isNotNull()).collect()
        rows = sorted(rows, key=lambda r: r["tag"])
        tags = tuple(r["tag"] for r in rows)
        if len(set(tags)) != len(tags):
            raise ValueError("vocabulary tags must be unique (ignoring case)")
        if any(t == "" for t in tags):
            raise ValueError("vocabulary tags must not be empty")
        return cls(
            tags=tags,
            teams=tuple(r["team"] for r in rows),
            countries=tuple((r["country"] if country_col else None) for r in rows),
        )

    # ----------------------------------------------------------------- patterns
    @property
    def pattern(self) -> str:
        """Java regex matching one whole-word vocabulary hashtag, any ASCII case.

        The tags form a prefix tree (``brenn(?:low)?``), so matching at a '#'
        costs the length of the tag, not the size of the vocabulary.
        """
        if not self.tags:
            # Matches nothing: an empty alternation would match the empty string.
            return r"(?!)"
        return rf"(?<![{WORD_CHAR}])#(?i:{prefix_tree_pattern(self.tags)})(?![{WORD_CHAR}])"

    def tag_to_team(self) -> Column:
        """Literal map from '#tag' (lowercase) to the team display name."""
        if not self.tags:
            return F.create_map().cast("map<string,string>")
        return F.map_from_arrays(
            F.array(*[F.lit("#" + t) for t in self.tags]),
            F.array(*[F.lit(n) for n in self.teams]),
        )

    # ------------------------------------------------------------- expressions
    def first_tag(self, text: Column | str) -> Column:
        """Leftmost whole-word vocabulary hashtag as written; '' if none, null for null text."""
        return F.regexp_extract(_col(text), self.pattern, 0)

    def all_tags(self, text: Column | str) -> Column:
        """Every non-overlapping whole-word vocabulary hashtag, left to right, as written."""
        return F.regexp_extract_all(_col(text), F.lit(self.pattern), 0)

    def has_tag(self, text: Column | str) -> Column:
        """True when the text holds a vocabulary hashtag; false for null or empty text."""
        return F.coalesce(_col(text).rlike(self.pattern), F.lit(False))

    def team_of(self, hashtag: Column | str) -> Column:
        """Team display name of a hashtag written in any case; null if not in the vocabulary."""
        return F.try_element_at(self.tag_to_team(), F.lower(_col(hashtag)))

    def is_vocabulary_tag(self, lowered_hashtag: Column | str) -> Column:
        """True when a lowercase '#tag' is in the vocabulary."""
        return F.map_contains_key(self.tag_to_team(), _col(lowered_hashtag))

    def exact_form(self, hashtag: Column | str) -> Column:
        """True when the hashtag is written exactly as '#' plus its lowercase tag."""
        h = _col(hashtag)
        return h == F.lower(h)


def prefix_tree_pattern(words: tuple[str, ...] | list[str]) -> str:
    """A regex matching exactly ``words``, written as a prefix tree of alternations."""
    tree: dict = {}
    for w in words:
        node = tree
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = {}

    def emit(node: dict) -> str:
        ends = "" in node
        branches = [re.escape(ch) + emit(child) for ch, child in sorted(node.items()) if ch != ""]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        if ends:
            return (body if len(branches) > 1 else "(?:" + body + ")") + "?"
        return body

    return emit(tree)


def names_pattern(names: tuple[str, ...] | list[str]) -> str:
    """A regex whose group 1 is, at every place where one of ``names`` stands, the longest such name.

    A name stands where no word character touches it and no '#' precedes it. A
    name inside a longer one does not count: 'Harland North' is not 'Harland'.
    Matches are empty (the name is looked at, not consumed), so names that
    overlap without one holding the other are all found.
    """
    start, end = f"(?<![{WORD_CHAR}#])", f"(?![{WORD_CHAR}])"

    def standing_alone(name: str) -> str:
        inside = [(n[:i], n[i:]) for n in names for i in range(1, len(n)) if n.startswith(name, i)]
        guards = [f"(?!(?<={start}{re.escape(before)}){re.escape(rest)}{end})" for before, rest in inside]
        return "".join(guards) + re.escape(name) + end

    longest_first = sorted(filter(None, names), key=lambda n: (-len(n), n))
    return rf"{start}(?=({'|'.join(map(standing_alone, longest_first))}))" if longest_first else "((?!))"


def any_hashtags(text: Column | str) -> Column:
    """Every hashtag of a text, lowercased, in order (vocabulary or not)."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(ANY_HASHTAG), 0), F.lower)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
