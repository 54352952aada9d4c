"""Ranks over time, restated standings and driver effects against plain versions."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators.ranking import rank_when_set
from pitwall.plans.ingestion import PROCESSED_RACES_SQL, PROCESSED_RESULTS_SQL
from tests.compare import assert_same_rows
from tests.conftest import duck_over


def test_ranks_in_a_long_season_with_ties_and_absences(spark):
    pick = random.Random(8)
    rows, now, expected = [], {}, []
    for place in range(1, 71):
        entered = pick.sample(range(30), pick.randint(1, 12))
        for member in entered:
            now[member] = now.get(member, 0) + pick.choice([0, 0, 1, 2])
            rows.append([member, place, None, now[member]])
        expected += [(m, place, 1 + sum(v > now[m] for v in now.values())) for m in entered]
    for row in rows:
        row[2] = min((p for m, p, *_ in rows if m == row[0] and p > row[1]), default=None)
    states = spark.createDataFrame([(1, *r, 70) for r in rows],
                                   "season int, member int, place int, next_place int, points int, places long")
    got = rank_when_set(states, ["season"], ["points"]).select("member", "place", "rank").collect()
    assert_same_rows(got, expected)


def plain_restatements(folder):
    """A batch-by-batch replay in Python."""
    con = duck_over(folder)
    seasons = dict(con.sql(f"SELECT DISTINCT race_id, race_year FROM ({PROCESSED_RACES_SQL}) "
                           "WHERE race_id IS NOT NULL").fetchall())
    dates = [d for d, in con.sql("SELECT DISTINCT file_date FROM results ORDER BY 1").fetchall()]
    stored, out = {}, []

    def standings(known):
        totals = {}
        for race, driver, position, points in stored.values():
            if race in known and seasons.get(race) is not None and driver is not None:
                t = totals.setdefault((seasons[race], driver), [0.0, 0])
                t[0] += points or 0
                t[1] += position == 1
        return {(year, driver): (*t, 1 + sum(tuple(o) > tuple(t) for (y, _), o in totals.items() if y == year))
                for (year, driver), t in totals.items()}

    for date in dates:
        known = {race for race, *_ in stored.values()}
        old = standings(known)
        kept = {}
        for r in con.sql("SELECT resultId, raceId, driverId, position, points FROM results "
                         f"WHERE file_date = '{date}'").fetchall():
            pair = r[1:3]
            if pair not in kept or (r[0] is None, r[0] or 0) < (kept[pair][0] is None, kept[pair][0] or 0):
                kept[pair] = r
        for r in kept.values():
            stored[(r[0], r[1]) if None not in r[:2] else object()] = r[1:]
        new = standings(known)
        if date != dates[0]:
            out += [(date, *k, *(x for pair in zip(old.get(k, (None,) * 3), new.get(k, (None,) * 3)) for x in pair))
                    for k in old.keys() | new.keys() if old.get(k) != new.get(k)]
    return out


def test_restatements(spark, odd_dir):
    expected = plain_restatements(odd_dir)
    assert_same_rows(jobs.standings_restatements(spark, odd_dir).collect(), expected)
    assert expected


def test_driver_and_car_effects(spark, odd_dir):
    got = {r.driver_id: r for r in jobs.driver_car_split(spark, odd_dir).collect()}
    rows = duck_over(odd_dir).sql(f"""
        WITH s AS (SELECT DISTINCT race_id, race_year FROM ({PROCESSED_RACES_SQL}) WHERE race_year IS NOT NULL)
        SELECT driver_id, constructor_id || '/' || race_year, CASE WHEN position <= 10 THEN 11 - position ELSE 0 END
        FROM ({PROCESSED_RESULTS_SQL}) JOIN s USING (race_id)
        WHERE driver_id IS NOT NULL AND constructor_id IS NOT NULL""").fetchall()
    drivers, cars = (sorted({r[k] for r in rows}) for k in (0, 1))
    n, m = len(drivers), len(cars)
    at = [{v: k for k, v in enumerate(x)} for x in (drivers, cars)]
    d, c = np.array([at[0][r[0]] for r in rows]), np.array([n + at[1][r[1]] for r in rows])
    score = np.array([r[2] for r in rows], float)
    matrix, right = np.eye(n + m) * 10, np.zeros(n + m)
    for a in (d, c):
        np.add.at(right, a, score - score.mean())
        for b in (d, c):
            np.add.at(matrix, (a, b), 1)
    effects = np.linalg.solve(matrix, right)
    assert got.keys() == set(drivers)
    for k, driver in enumerate(drivers):
        own, r = d == k, got[driver]
        assert r.entries == own.sum() and abs(r.mean_score - score[own].mean()) < 1e-9
        assert abs(r.driver_effect - effects[k]) < 1e-4
        assert abs(r.car_effect - effects[c[own]].mean()) < 1e-4
