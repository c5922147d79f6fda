"""Breaks in daily counts, against every possible cut of short made-up series."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tabulon.operators.change_points import cheapest_cut, cheapest_cuts
from tabulon.plans import ratings as R


def every_cut(series, penalty):
    best = None
    for size in range(len(series)):
        for breaks in combinations(range(1, len(series)), size):
            runs = list(zip([0, *breaks], [*breaks, len(series)]))
            sums = [(b - a, sum(series[a:b])) for a, b in runs]
            cost = penalty * size + sum(n * math.log(length / n) for length, n in sums if n)
            if best is None or (round(cost, 7), size, breaks) < best[0]:
                best = (round(cost, 7), size, breaks), [(a, b, n) for (a, b), (_, n) in zip(runs, sums)]
    return best[1]


@pytest.mark.parametrize("penalty", [0.5, 2, 10])
def test_cuts_match_every_possible_cut(penalty):
    random.seed(10)
    for _ in range(60):
        series = [random.choice([0, 0, 1, random.randrange(30)]) for _ in range(random.randrange(1, 10))]
        series[random.randrange(len(series))] += 1
        if random.random() < 0.3:
            series += series[::-1]
        series = series[:11]
        days = np.flatnonzero(series)
        if len(days):
            assert cheapest_cut(days, np.array(series)[days], len(series), penalty) == every_cut(series, penalty), series


def test_a_jump_is_found_and_steady_series_stay_whole():
    rng = np.random.default_rng(11)
    steady, jump = rng.poisson(3, 1000), np.concatenate([rng.poisson(1, 400), rng.poisson(6, 300), rng.poisson(1, 300)])
    cut = lambda series: cheapest_cut(np.flatnonzero(series), series[series > 0], len(series))
    assert len(cut(steady)) == 1
    assert [abs(a - b) <= 3 for (a, _, _), b in zip(cut(jump), [0, 400, 700], strict=True)] == [True] * 3


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_runs_cover_the_period(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = defaultdict(lambda: defaultdict(int))
    for r in R.valid_ratings(spark, data_dir).select("movie_id", "date").collect():
        counts[r.movie_id][r.date] += 1
    dates = [d for days in counts.values() for d in days]
    runs = defaultdict(list)
    for r in sorted(R.rating_volume_breaks(spark, data_dir).collect()):
        runs[r.movie_id].append(r)
    assert runs.keys() == counts.keys()
    for movie, found in runs.items():
        assert found[0].start_date == min(dates) and found[-1].end_date == max(dates)
        assert all(b.start_date - a.end_date == dt.timedelta(1) for a, b in zip(found, found[1:]))
        for r in found:
            assert r.ratings == sum(n for d, n in counts[movie].items() if r.start_date <= d <= r.end_date)
            assert r.per_day == pytest.approx(r.ratings / ((r.end_date - r.start_date).days + 1))


def test_series_cut_together_are_cut_as_alone():
    rng = np.random.default_rng(4)
    series = [rng.poisson(rng.choice([0.1, 1, 5], 3).repeat(20)) for _ in range(150)]
    counted = [(np.flatnonzero(s), s[s > 0]) for s in series]
    assert cheapest_cuts(counted, 60, 2.0) == [cheapest_cut(*c, 60, 2.0) for c in counted]
