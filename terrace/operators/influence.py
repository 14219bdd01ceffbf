"""Accounts ranked by the teams they tag and by who else tags those teams.

Every account passes its score on to the teams it tags, and every team hands
its own back to the accounts that tag it, both in proportion to their ties; the
rest of each score is dealt out evenly (PageRank on the graph of accounts and
teams). Where the scores settle depends on the teams alone: one pass over the
accounts adds up how closely teams are tied through them, a linear system as
small as the vocabulary gives the teams' scores, and every account's score
follows from its own row. No pass is repeated and accounts are shuffled once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The part of a score that is passed on along ties.
PASSED_ON = 0.85


def _team_scores(ties: DataFrame) -> dict[str, float]:
    """Each team's settled score per unit of tie."""
    one = ties.select("given", "ties", F.inline("ties").alias("team", "tie"))
    two = one.select("given", "team", "tie", F.inline("ties").alias("other", "other_tie"))
    shared = two.groupBy("team", "other").agg(
        F.sum(F.col("tie") * F.col("other_tie") / F.col("given")).alias("shared"),
        F.sum(F.col("tie") / F.col("given")).alias("voice"),
    )
    rows = shared.collect()  # at most the vocabulary squared
    teams = sorted({r["team"] for r in rows})
    place = {t: i for i, t in enumerate(teams)}
    between, voice = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    for r in rows:
        between[place[r["team"]], place[r["other"]]] = r["shared"]
        if r["team"] == r["other"]:
            voice[place[r["team"]]] = r["voice"]
    received = between.sum(axis=0)
    scores = np.linalg.solve(np.eye(len(teams)) - PASSED_ON * between / received, (1 - PASSED_ON) * voice)
    return dict(zip(teams, (scores / received).tolist()))


def influence(counts: DataFrame) -> DataFrame:
    """``user, score, teams, mentions`` from ``user, team, mentions``, one row per pair; the average account scores 1.

    A tie grows with the logarithm of the mentions, so that repeating a tag
    gains little. No mentions give no rows.
    """
    pairs = counts.select("user", "mentions", F.struct("team", F.log1p("mentions").alias("tie")).alias("_tie"))
    ties = pairs.groupBy("user").agg(
        F.collect_list("_tie").alias("ties"), F.sum("_tie.tie").alias("given"), F.sum("mentions").alias("mentions")
    ).checkpoint()
    scores = [F.lit(v) for pair in _team_scores(ties).items() for v in pair]
    worth = F.create_map(*scores).cast("map<string,double>")
    handed = F.aggregate("ties", F.lit(0.0), lambda total, t: total + t["tie"] * worth[t["team"]])
    score = F.round(1 - PASSED_ON + PASSED_ON * handed, 6)
    return ties.select("user", score.alias("score"), F.size("ties").alias("teams"), "mentions")
