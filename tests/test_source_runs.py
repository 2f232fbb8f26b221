"""Runs from published addresses, the quality gate, damaged deliveries and storage settings, on made-up files."""

from __future__ import annotations

import gzip
import os

import pytest

from tests.conftest import multiset
from tests.test_store_and_pipeline import _blocked, _dump, _file_state
from viewrank.jobs import pipeline
from viewrank.sources import staging
from viewrank.sources.text import read_report_lines
from viewrank.streaming import dumps as streams

HOURS = [f"2020-06-01-0{h}" for h in range(5)]


def _halve(path):
    """Cut a file short on purpose."""
    with open(path, "rb") as file:
        data = file.read()
    os.truncate(path, len(data) // 2)
    return data


def test_a_run_from_urls_tells_what_became_of_each_hour(spark, workdir):
    source, base, staged = (os.path.join(workdir, d) for d in ("published", "reports", "staged"))
    paths = [_dump(source, key, [f"en P{i} {i} 0" for i in range(500)] + ["en Blocked 9999 0"]) for key in HOURS[:3]]
    with gzip.open(_dump(source, HOURS[3], []), "wb"):
        pass  # a gzip file without lines
    whole = _halve(paths[1])
    listed = os.path.join(workdir, "excluded.txt")
    run = lambda: pipeline.backfill_from_urls(
        spark, HOURS[0], "2020-06-01-05", base, f"file://{source}", f"file://{listed}", staged, n=2
    )
    with pytest.raises(pipeline.MissingBlocklistError, match="excluded.txt"):
        run()
    assert not os.path.exists(base)
    with open(listed, "w") as out:
        out.write("en Blocked\n")
    assert run() == dict(zip(HOURS, ["written", "damaged", "written", "written", "missing"], strict=True))
    assert not os.path.exists(os.path.join(base, f"datetime={HOURS[1]}"))
    before = _file_state(base)
    with open(paths[1], "wb") as out:
        out.write(whole)
    assert run() == dict(zip(HOURS, ["done", "written", "done", "done", "missing"], strict=True))
    assert before.items() <= _file_state(base).items()
    lines = read_report_lines(spark, base).collect()
    assert multiset(lines) == multiset([(key, i, "en", f"P{500 - i}", 500 - i) for key in HOURS[:3] for i in (1, 2)])
    os.truncate(listed, 0)
    finished = pipeline.backfill_from_urls(spark, HOURS[0], HOURS[4], base, "file:///none", "file:///none", staged)
    assert set(finished.values()) == {"done"}  # nothing pending, so nothing is fetched


def test_only_valid_dumps_are_ranked(spark, workdir):
    base = os.path.join(workdir, "reports")
    lines = {HOURS[0]: ["en A 5 0"] * 99 + ["en B x 0"], HOURS[1]: ["en A 5 0"] * 98 + ["en B x 0", "en"], HOURS[2]: ["", " "]}
    dumps = {key: _dump(workdir, key, rows, dated=False) for key, rows in lines.items()}
    dumps[HOURS[3]] = _dump(workdir, HOURS[3], [f"en P{i} {i} 0" for i in range(900)], dated=False)
    _halve(dumps[HOURS[3]])
    with pytest.raises(pipeline.RejectedDumpsError) as err:
        pipeline.rank_valid_dumps(spark, dumps, base, _blocked(spark), threshold=0.01, n=100)
    assert err.value.hours == [HOURS[1]] and err.value.damaged == [HOURS[3]]
    assert {r.datetime: r.malformed_share for r in err.value.quality.collect()} == {HOURS[0]: 0.01, HOURS[1]: 0.02, HOURS[2]: None}
    assert sorted(d for d in os.listdir(base) if d.startswith("datetime")) == [f"datetime={HOURS[0]}", f"datetime={HOURS[2]}"]
    written = read_report_lines(spark, base).collect()
    assert len(written) == 100 and written[-1].count_views is None
    del dumps[HOURS[3]]
    assert pipeline.rank_valid_dumps(spark, dumps, base, _blocked(spark), threshold=1.0).count() == 3


def test_a_damaged_delivery_stops_no_hour_and_can_be_repaired(spark, workdir):
    landing, base, progress = (os.path.join(workdir, d) for d in ("landing", "reports", "progress"))
    run = lambda: streams.rank_arriving_dumps(spark, landing, _blocked(spark), base, progress, n=1)
    paths = [_dump(landing, key, [f"en P{i} {i} 0" for i in range(500)], dated=False) for key in HOURS[:3]]
    whole = [_halve(path) for path in paths[:2]]
    with gzip.open(_dump(landing, HOURS[3], [], dated=False), "wb"):
        pass  # a gzip file without lines
    run()
    states = lambda: {r.datetime: (r.damaged_arrivals, r.state) for r in streams.arrival_states(streams.arrivals(spark, base)).collect()}
    assert states() == {HOURS[0]: (1, "damaged"), HOURS[1]: (1, "damaged"), HOURS[2]: (0, "written"), HOURS[3]: (0, "written")}
    assert sorted(d for d in os.listdir(base) if d.startswith("datetime")) == [f"datetime={HOURS[2]}", f"datetime={HOURS[3]}"]
    again = os.path.join(landing, "second", os.path.basename(paths[0]))
    os.makedirs(os.path.dirname(again))
    with open(again, "wb") as out:
        out.write(whole[0])
    run()
    run()
    assert states()[HOURS[0]] == (1, "written") and states()[HOURS[1]] == (1, "damaged")
    assert multiset(read_report_lines(spark, base).collect()) == multiset([(key, 1, "en", "P499", 499) for key in (HOURS[0], HOURS[2])])


def test_gzip_check():
    data = gzip.compress(os.urandom(3000)) + gzip.compress(b"") + gzip.compress(b"x" * 20_000_000)

    def whole(parts):
        check = staging.GzipCheck()
        for part in parts:
            check.feed(part)
        return check.whole

    assert whole([data]) and whole([data[i : i + 7] for i in range(0, len(data), 7)]) and whole([data, b"\0" * 9])
    assert not whole([]) and not whole([data[:-1]]) and not whole([b"text"]) and not whole([data, b"text"])
    assert not whole([data[:50], b"?" * 20, data[70:]])
