"""Randomised checks of the ranking operators against brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import multiset
from tests.test_ranking import VIEWS_DDL, _brute_top
from viewrank.operators.ranking import number_rows, top_pages
from viewrank.schemas import report_order

ROW = st.tuples(
    st.sampled_from(["h1", "h2"]),
    st.sampled_from(["en", "en.m", "de", None]),
    st.one_of(st.none(), st.sampled_from(["A", "a", "B", "Café", "Caf%C3%A9", "Z_1", ""])),
    st.one_of(st.none(), st.integers(min_value=-3, max_value=6)),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=60), n=st.integers(min_value=1, max_value=8), parts=st.integers(1, 5))
def test_top_n_is_the_brute_force_top_n(spark, rows, n, parts):
    df = spark.createDataFrame(rows, VIEWS_DDL).repartition(parts)
    assert multiset(top_pages(df, n).collect()) == multiset(_brute_top(rows, n))


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=60), parts=st.integers(1, 4))
def test_number_rows_counts_each_hour_from_one(spark, rows, parts):
    df = spark.createDataFrame(rows, VIEWS_DDL)
    numbered = number_rows(df, ["datetime"], report_order(), num_partitions=parts).collect()
    by_hour: dict = {}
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


def test_hour_functions_agree_with_calendar_arithmetic(spark):
    import datetime as dt
    import random

    rnd = random.Random(5)
    hours = [dt.datetime(1971, 1, 1) + dt.timedelta(hours=rnd.randrange(0, 24 * 365 * 128)) for _ in range(2000)]
    # Month, year and leap-day boundaries on both sides of the shift.
    hours += [dt.datetime(y, m, d, 23) for y, m, d in [(2024, 2, 28), (2024, 2, 29), (2025, 2, 28), (2025, 12, 31), (2000, 2, 29)]]
    rows = [(h.strftime("%Y-%m-%d-%H"), f"pageviews-{h + dt.timedelta(hours=1):%Y%m%d-%H}0000.gz") for h in hours]
    from viewrank.functions.hours import dump_file_key, dump_file_name, format_hour_key, parse_hour_key

    df = spark.createDataFrame(rows, "key STRING, name STRING").repartition(4)
    got = df.select(
        "key",
        "name",
        dump_file_key("name").alias("key_from_name"),
        dump_file_name(parse_hour_key("key")).alias("name_from_key"),
        format_hour_key(parse_hour_key("key")).alias("key_round_trip"),
    ).collect()
    assert all(r.key_from_name == r.key and r.name_from_key == r.name and r.key_round_trip == r.key for r in got)


BLOCK = st.tuples(st.sampled_from(["en", "en.m", "de"]), st.one_of(st.none(), st.sampled_from(["A", "a", "B", "Café"])))


@SETTINGS
@given(rows=st.lists(ROW, min_size=0, max_size=50), blocked=st.lists(BLOCK, min_size=0, max_size=8))
def test_exclusion_splits_the_views_exactly(spark, rows, blocked):
    from viewrank.operators.exclusion import blocked_rows, exclude_blocked

    views = spark.createDataFrame(rows, VIEWS_DDL)
    pairs = spark.createDataFrame(blocked, "domain_code STRING, page_title STRING")
    kept = multiset(exclude_blocked(views, pairs).collect())
    removed = multiset(blocked_rows(views, pairs).collect())
    assert kept + removed == multiset(rows)
    blocked_set = {b for b in blocked if b[1] is not None}
    assert all((r[1], r[2]) not in blocked_set for r in kept.elements())


def test_stage_totals_never_grow(spark, tables_root):
    import os

    from viewrank.jobs import warehouse

    folder = os.path.join(tables_root, "sf0.001")
    totals = {}
    for r in warehouse.hourly_control_totals(spark, folder).collect():
        totals.setdefault(r.datetime, {})[r.stage] = r.row_count
    assert totals and all(t["scan"] >= t["kept"] >= t["top"] for t in totals.values())


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=50), n=st.integers(1, 5), more=st.integers(1, 5))
def test_raising_n_never_removes_a_row(spark, rows, n, more):
    df = spark.createDataFrame(rows, VIEWS_DDL)
    small = multiset(top_pages(df, n).collect())
    large = multiset(top_pages(df, n + more).collect())
    assert not (small - large)
    assert multiset(top_pages(df, len(rows)).collect()) == multiset(rows)
