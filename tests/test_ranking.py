"""Exclusion, top-n per group, row numbering and their plans."""

from __future__ import annotations

import random

import pytest

from tests.conftest import multiset
from viewrank.jobs.pipeline import rank_views
from viewrank.operators.exclusion import blocked_rows, exclude_blocked
from viewrank.operators.ranking import number_rows, order_report, rank_in_group, top_n, top_pages
from viewrank.schemas import rank_order, report_order

VIEWS_DDL = "datetime STRING, domain_code STRING, page_title STRING, count_views BIGINT"


def _views(spark, rows):
    return spark.createDataFrame(rows, VIEWS_DDL)


def test_exclusion_then_top_two_in_report_order(spark):
    h = "2020-06-01-08"
    views = _views(
        spark,
        [
            (h, "en", "Home", 50),
            (h, "en", "Gamma", 30),
            (h, "en", "Beta", 30),
            (h, "en", "Alpha", 30),
            (h, "en.m", "Home", 9),
            (h, "fr", "Home", 7),
            (h, "fr", "Café", 8),
            (h, "fr", "home", 1),
            (h, "de", "Solo", 3),
            (h, "de", "Solo", 3),
        ],
    )
    blocked = spark.createDataFrame(
        [("en", "Home"), ("en", "Home"), ("fr", "Caf%C3%A9"), ("fr", "home"), ("xx", "Nothing")],
        "domain_code STRING, page_title STRING",
    )
    report = rank_views(views, blocked, n=2).orderBy(*report_order())
    assert [(r.domain_code, r.page_title, r.count_views) for r in report.collect()] == [
        ("de", "Solo", 3),
        ("de", "Solo", 3),
        ("en", "Alpha", 30),
        ("en", "Beta", 30),
        ("en.m", "Home", 9),
        ("fr", "Café", 8),
        ("fr", "Home", 7),
    ]


def test_null_keys_are_never_excluded(spark):
    h = "2020-06-01-08"
    views = _views(spark, [(h, None, "A", 1), (h, "en", None, 2), (h, "en", "A", 3), (h, "en.m", "A", 4)])
    blocked = spark.createDataFrame(
        [("en", "A"), ("en", None), (None, "A")], "domain_code STRING, page_title STRING"
    )
    kept = exclude_blocked(views, blocked)
    assert multiset(kept.collect()) == multiset([(h, None, "A", 1), (h, "en", None, 2), (h, "en.m", "A", 4)])
    assert multiset(blocked_rows(views, blocked).collect()) == multiset([(h, "en", "A", 3)])


def test_exclusion_broadcasts_a_small_list(spark, workdir):
    views = _views(spark, [("h", "en", "A", 1)])
    path = f"{workdir}/blocked.parquet"
    spark.createDataFrame([("en", "A")], "domain_code STRING, page_title STRING").write.parquet(path)
    plan = exclude_blocked(views, spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def _brute_top(rows, n):
    """Brute-force top-n per (datetime, domain): views desc nulls last, title asc nulls last."""
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    out = []
    for members in groups.values():
        members.sort(key=lambda r: (r[3] is None, -(r[3] or 0), r[2] is None, (r[2] or "").encode("utf-8")))
        out.extend(members[:n])
    return out


def _skewed_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(4000):
        # One hot site holds most rows; copies, null counts, null titles and null sites are mixed in.
        domain = "en" if rnd.random() < 0.6 else rnd.choice(["de", "fr", None, "ja.m"])
        title = None if rnd.random() < 0.02 else f"P{rnd.randint(0, 300)}"
        count = None if rnd.random() < 0.05 else rnd.randint(-2, 50)
        rows.append((rnd.choice(["h1", "h2"]), domain, title, count))
    rows += [("h1", "en", "Copy", 7)] * 300
    return rows


@pytest.mark.parametrize("n", [1, 25, 1500])
def test_top_n_matches_brute_force(spark, n):
    rows = _skewed_rows()
    df = _views(spark, rows).repartition(7)
    got = top_pages(df, n).collect()
    assert multiset(got) == multiset(_brute_top(rows, n))


def test_top_n_above_threshold_uses_bucketed_phase(spark):
    rows = _skewed_rows(3)
    df = _views(spark, rows)
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    try:
        got = top_pages(df, 40, keep_rank=True).collect()
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    expected = _brute_top(rows, 40)
    assert multiset((r.datetime, r.domain_code, r.page_title, r.count_views) for r in got) == multiset(expected)
    ranks = {}
    for r in got:
        ranks.setdefault((r.datetime, r.domain_code), []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())


def test_top_n_rejects_non_positive_n(spark):
    with pytest.raises(ValueError):
        top_n(_views(spark, [("h", "en", "A", 1)]), 0)


def test_top_n_plans_a_partial_group_limit(spark):
    plan = top_pages(_views(spark, _skewed_rows()), 25)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_rank_in_group_numbers_every_row(spark):
    rows = _skewed_rows(5)
    ranked = rank_in_group(_views(spark, rows)).collect()
    groups = {}
    for r in ranked:
        groups.setdefault((r.datetime, r.domain_code), []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in groups.values())
    assert len(ranked) == len(rows)


def test_number_rows_spreads_groups_and_counts_exactly(spark):
    rows = _skewed_rows(11)
    df = _views(spark, rows)
    numbered = number_rows(df, ["datetime"], report_order(), "line_no", num_partitions=5).collect()
    by_hour = {}
    for r in numbered:
        by_hour.setdefault(r.datetime, []).append(r)
    for members in by_hour.values():
        members.sort(key=lambda r: r.line_no)
        assert [r.line_no for r in members] == list(range(1, len(members) + 1))
        keys = [
            (r.domain_code is not None, (r.domain_code or "").encode(), r.count_views is None,
             -(r.count_views or 0), r.page_title is None, (r.page_title or "").encode())
            for r in members
        ]
        assert keys == sorted(keys)
    assert multiset((r.datetime, r.domain_code, r.page_title, r.count_views) for r in numbered) == multiset(rows)


def test_rank_order_is_views_then_title(spark):
    df = _views(spark, [("h", "en", "b", 5), ("h", "en", "a", 5), ("h", "en", None, 9), ("h", "en", "c", None)])
    got = [r.page_title for r in df.orderBy(*rank_order()).collect()]
    assert got == [None, "a", "b", "c"]


def test_exclusion_is_the_same_by_broadcast_and_by_shuffle(spark):
    rows = _skewed_rows(13)
    views = _views(spark, rows)
    blocked = spark.createDataFrame(
        [("en", f"P{i}") for i in range(0, 300, 7)] + [("de", None), ("en", "Copy")],
        "domain_code STRING, page_title STRING",
    )
    small = exclude_blocked(views, blocked).collect()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = exclude_blocked(views, blocked)
        plan = large._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        large = large.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    pairs = {("en", f"P{i}") for i in range(0, 300, 7)} | {("en", "Copy")}
    expected = [r for r in rows if (r[1], r[2]) not in pairs]
    assert multiset(large) == multiset(small) == multiset(expected)


def test_number_rows_agrees_with_a_window(spark):
    rows = _skewed_rows(17)
    df = _views(spark, rows)
    by_window = rank_in_group(df, ["datetime", "domain_code"], rank_order(), "rank").collect()
    by_range = number_rows(df, ["datetime", "domain_code"], rank_order(), "rank", num_partitions=6)
    assert multiset(by_window) == multiset(by_range.collect())


def test_order_report_sorts_like_the_report_file(spark):
    rows = [("h2", "en", "B", 5), ("h1", "en", "A", 5), ("h1", None, "Z", 1), ("h1", "en", "C", None), ("h1", "de", "D", 9)]
    got = [tuple(r) for r in order_report(_views(spark, rows).repartition(3)).collect()]
    assert got == [("h1", None, "Z", 1), ("h1", "de", "D", 9), ("h1", "en", "A", 5), ("h1", "en", "C", None), ("h2", "en", "B", 5)]
