"""Approximate queries within their stated error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import data_dir
from terrace.operators import text as TX
from terrace.plans import mentions, words
from terrace.sources.tables import read_table


def test_distinct_terms_within_two_percent(spark):
    folder = data_dir("sf0.01")
    est = words.approx_distinct_terms(spark, folder).first().distinct_terms
    exact = TX.term_frequencies(read_table(spark, folder, "text_lines"), "value").count()
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_users_within_five_percent(spark):
    folder = data_dir("odd")
    est = {r.team: r.users for r in mentions.approx_distinct_users_per_team(spark, folder).collect()}
    enriched = mentions.enriched_posts(spark, folder)
    exact = {r.team: r.n for r in enriched.groupBy("team").agg(F.countDistinct("user").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for team, n in exact.items():
        assert abs(est[team] - n) <= 0.05 * n, team


def test_approx_top_terms_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {r.token: r["count"] for r in words.term_frequencies(spark, folder).collect()}
    n_total = sum(exact.values())
    c50 = sorted(exact.values(), reverse=True)[49]
    got = {r.token: r["count"] for r in words.approx_top_terms(spark, folder).collect()}
    assert len(got) == 50
    for token, est in got.items():
        assert abs(est - exact[token]) <= 0.01 * exact[token]
        assert exact[token] >= c50 - 0.001 * n_total
    for token, c in exact.items():
        if c > c50 + 0.001 * n_total:
            assert token in got
