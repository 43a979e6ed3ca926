"""Per-car sequence operators against brute-force versions, with buckets far
smaller than the sessions so that stitching across buckets is exercised."""

import datetime as dt
import random

import pytest

from fleetlens.operators.sequences import gaps, runs_of_flag, sessions, trailing_mean

SEC = 1_000_000
BASE = dt.datetime(2024, 3, 4)


@pytest.fixture(scope="module")
def rows():
    """Made-up readings: three cars, one much busier, with ties, bursts,
    silences and a row exactly at a bucket edge."""
    rnd = random.Random(7)
    out = []
    for car, n in ((1, 400), (2, 60), (3, 5)):
        t = 0.0
        for i in range(n):
            t += rnd.choice([0, 1, 3, 30, 200, 599, 600, 601, 900, 3600])
            out.append((car, BASE + dt.timedelta(seconds=t), rnd.choice([None, 10, 50, 130]),
                        rnd.random() < 0.6, i))
    out.append((1, BASE + dt.timedelta(seconds=120), 70, True, 10_000))
    out.append((None, BASE, 1, True, 10_001))
    out.append((2, None, 1, True, 10_002))
    return out


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "car long, t timestamp, v int, flag boolean, seq int")


def by_car(rows):
    cars = {}
    for r in rows:
        if r[0] is not None and r[1] is not None:
            cars.setdefault(r[0], []).append(r)
    return cars


def brute_sessions(rows, gap_s):
    out = []
    for car, rs in by_car(rows).items():
        rs.sort(key=lambda r: r[1])
        cur = [rs[0]]
        for r in rs[1:]:
            if (r[1] - cur[-1][1]).total_seconds() >= gap_s:
                out.append((car, cur))
                cur = []
            cur.append(r)
        out.append((car, cur))
    return sorted((car, c[0][1], c[-1][1], len(c), max([r[2] for r in c if r[2] is not None], default=None))
                  for car, c in out)


@pytest.mark.parametrize("bucket_s", [60, 900, 86_400])
def test_sessions_match_brute_force(frame, rows, bucket_s):
    got = sessions(frame, "car", "t", 600 * SEC, bucket_s * SEC, value_col="v").collect()
    got = sorted((r.car, r.first_time, r.last_time, r.rows, r.max_value) for r in got)
    assert got == brute_sessions(rows, 600)


@pytest.mark.parametrize("bucket_s", [60, 900])
def test_gaps_match_brute_force(frame, rows, bucket_s):
    expected = []
    for car, rs in by_car(rows).items():
        ts = sorted({r[1] for r in rs})
        expected += [(car, a, b) for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > 600]
    got = sorted((r.car, r.gap_start, r.gap_end) for r in
                 gaps(frame, "car", "t", 600 * SEC, bucket_s * SEC).collect())
    assert got == sorted(expected)


@pytest.mark.parametrize("bucket_s", [60, 3_600])
def test_runs_match_brute_force(frame, rows, bucket_s):
    expected = []
    for car, rs in by_car(rows).items():
        rs.sort(key=lambda r: (r[1], r[4]))
        run = []
        for r in rs + [None]:
            if r is not None and r[3]:
                run.append(r)
                continue
            if run:
                expected.append((car, run[0][1], run[-1][1], len(run)))
            run = []
    got = runs_of_flag(frame, "car", ["t", "seq"], "flag", "t", bucket_s * SEC).collect()
    assert sorted((r.car, r.run_start, r.run_end, r.length) for r in got) == sorted(expected)


@pytest.mark.parametrize("bucket_seconds", [300, 600])
def test_trailing_mean_matches_brute_force(frame, rows, bucket_seconds):
    out = trailing_mean(frame, "car", "t", 300 * SEC, "v", "n", "avg_v", bucket_micros=bucket_seconds * SEC)
    got = sorted((r.car, r.seq, r.n, None if r.avg_v is None else round(r.avg_v, 9))
                 for r in out.collect())
    expected = []
    for car, rs in by_car(rows).items():
        for r in rs:
            frame_rows = [x for x in rs if 0 <= (r[1] - x[1]).total_seconds() <= 300]
            vals = [x[2] for x in frame_rows if x[2] is not None]
            expected.append((car, r[4], len(frame_rows),
                             None if not vals else round(sum(vals) / len(vals), 9)))
    assert got == sorted(expected)
