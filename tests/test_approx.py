"""Approximate and sampled queries against exact answers and their allowed error."""

from __future__ import annotations

import math

from pitwall import jobs
from pitwall.plans.ingestion import (PROCESSED_LAP_TIMES_SQL, PROCESSED_RACES_SQL,
                                     PROCESSED_RESULTS_SQL)
from tests.conftest import duck_over


def test_distinct_drivers_per_season(spark, odd_dir):
    got = {r.race_year: (r.rows, r.drivers)
           for r in jobs.approx_distinct_drivers_per_season(spark, odd_dir).collect()}
    exact = duck_over(odd_dir).sql(f"""
        SELECT ra.race_year, count(*), count(DISTINCT r.driver_id)
        FROM ({PROCESSED_RESULTS_SQL}) r JOIN ({PROCESSED_RACES_SQL}) ra ON r.race_id = ra.race_id
        WHERE ra.race_year IS NOT NULL GROUP BY ra.race_year""").fetchall()
    assert set(got) == {y for y, _, _ in exact}
    for year, rows, drivers in exact:
        assert got[year][0] == rows
        if drivers < 100:
            assert got[year][1] == drivers
        else:
            assert math.floor(drivers * 0.95) <= got[year][1] <= math.ceil(drivers * 1.05)


def test_lap_time_quantiles_within_rank_error(spark, odd_dir):
    got = {r.race_id: r for r in jobs.approx_lap_time_quantiles(spark, odd_dir).collect()}
    laps = duck_over(odd_dir).sql(f"""
        SELECT race_id, list(milliseconds ORDER BY milliseconds) FROM ({PROCESSED_LAP_TIMES_SQL})
        WHERE race_id IS NOT NULL AND milliseconds IS NOT NULL GROUP BY race_id""").fetchall()
    assert set(got) == {r for r, _ in laps}
    for race, values in laps:
        n = len(values)
        assert got[race].timed_laps == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[race].p50_ms), (0.9, got[race].p90_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


def test_frequent_drivers(spark, odd_dir):
    got = {r.driver_id: r for r in jobs.approx_frequent_drivers(spark, odd_dir).collect()}
    counts = duck_over(odd_dir).sql(f"""
        SELECT driver_id, count(*) FROM ({PROCESSED_LAP_TIMES_SQL}) GROUP BY driver_id""").fetchall()
    total = sum(c for _, c in counts)
    for driver, c in counts:
        if driver is None:
            continue
        if c >= 0.01 * total:
            assert driver in got
        if c < 0.009 * total:
            assert driver not in got
        if driver in got:
            assert abs(got[driver].laps_estimate - c) <= 0.001 * total
            assert abs(got[driver].share - got[driver].laps_estimate / total) < 1e-12


def test_sample_is_stratified_reproducible_and_drawn_from_input(spark, odd_dir):
    first = jobs.sample_lap_times(spark, odd_dir, seed=5).collect()
    again = jobs.sample_lap_times(spark, odd_dir, seed=5).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    con = duck_over(odd_dir)
    population = con.sql(f"""
        SELECT ra.race_year, l.race_id, l.driver_id, l.lap, l.milliseconds
        FROM ({PROCESSED_LAP_TIMES_SQL}) l
        JOIN (SELECT DISTINCT race_id, race_year FROM ({PROCESSED_RACES_SQL})) ra
          ON l.race_id = ra.race_id""").fetchall()
    from collections import Counter
    pop, sample = Counter(population), Counter(map(tuple, first))
    assert all(sample[k] <= pop[k] for k in sample)
    per_season = Counter(r[0] for r in population)
    kept = Counter(r[0] for r in first)
    for season, n in per_season.items():
        assert abs(kept[season] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
