"""Presentation tables and dominance reports against a row-by-row simulation of
the batch pipeline."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans import presentation
from tests import simulation as sim
from tests.compare import assert_same_rows, norm


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark):
    from tests.conftest import data_dir
    folder = data_dir(request.param)
    return folder, sim.simulate(sim.load_feeds(folder))


RR_COLS = ["race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
           "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
           "points", "position", "file_date"]


def test_race_results(spark, case):
    folder, expected = case
    got = jobs.race_results(spark, folder).select(RR_COLS).collect()
    assert_same_rows(got, [tuple(r[c] for c in RR_COLS) for r in expected["race_results"]])


def test_standings(spark, case):
    folder, expected = case
    cols = ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"]
    assert_same_rows(jobs.driver_standings(spark, folder).collect(),
                     [tuple(r[c] for c in cols) for r in expected["driver_standings"]])
    cols = ["race_year", "team", "total_points", "wins", "rank"]
    assert_same_rows(jobs.constructor_standings(spark, folder).collect(),
                     [tuple(r[c] for c in cols) for r in expected["constructor_standings"]])


def test_calculated_race_results(spark, case):
    folder, expected = case
    cols = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
            "points", "calculated_points"]
    got = jobs.calculated_race_results(spark, folder).select(
        *cols, F.col("updated_date").isNull(), F.col("created_date").isNotNull()).collect()
    exp = [(*(r[c] for c in cols), r["updated_date"] is None, True)
           for r in expected["calculated_race_results"]]
    assert_same_rows(got, exp)


@pytest.mark.parametrize("job,entity,minimum,years", [
    (jobs.dominant_drivers, "driver_name", 50, None),
    (jobs.dominant_drivers_2011_2020, "driver_name", 50, (2011, 2020)),
    (jobs.dominant_drivers_2001_2010, "driver_name", 50, (2001, 2010)),
    (jobs.dominant_teams, "team_name", 100, None),
    (jobs.dominant_teams_2011_2020, "team_name", 100, (2011, 2020)),
    (jobs.dominant_teams_2001_2010, "team_name", 100, (2001, 2010)),
])
def test_dominance(spark, case, job, entity, minimum, years):
    folder, expected = case
    rows = job(spark, folder).collect()
    assert_same_rows(rows, sim.dominance(expected["calculated_race_results"], entity, minimum,
                                         years))
    avgs = [r.avg_points for r in rows]
    assert avgs == sorted(avgs, reverse=True)


def test_ranked_and_trend(spark, case):
    folder, expected = case
    calc = expected["calculated_race_results"]
    assert_same_rows(jobs.ranked_drivers(spark, folder).collect(),
                     sim.ranked(calc, "driver_name", 50))
    assert_same_rows(jobs.ranked_teams(spark, folder).collect(),
                     sim.ranked(calc, "team_name", 100))
    trend = jobs.top_driver_trend(spark, folder).collect()
    assert_same_rows(trend, sim.trend(calc, "driver_name", 50, 10))
    assert_same_rows(jobs.top_team_trend(spark, folder).collect(),
                     sim.trend(calc, "team_name", 100, 5))
    keys = [(r.race_year, -r.avg_points) for r in trend if r.race_year is not None]
    assert keys == sorted(keys)


def test_affected_seasons(spark, case):
    folder, expected = case
    latest = max(r["file_date"] for r in expected["race_results"])
    seasons = {r["race_year"] for r in expected["race_results"]
               if r["file_date"] == latest and r["race_year"] is not None}
    exp = [tuple(r[c] for c in RR_COLS) for r in expected["race_results"]
           if r["race_year"] in seasons]
    assert_same_rows(jobs.affected_seasons(spark, folder).select(RR_COLS).collect(), exp)


def test_drift(spark, case):
    """Stored rows of the simulation against its processed tables joined row by row."""
    folder, expected = case
    columns = RR_COLS[:14]
    stored = Counter(tuple(norm(r[c]) for c in columns) for r in expected["race_results"])
    rebuilt = Counter(tuple(norm(r[c]) for c in columns) for r in expected["rebuilt"])
    both = [(*k, stored[k], rebuilt[k]) for k in stored | rebuilt if stored[k] != rebuilt[k]]
    assert both
    assert_same_rows(jobs.presentation_drift(spark, folder).collect(), both)


def test_races_are_not_sent_whole_to_every_task(spark):
    """However small their files look, races are joined by shuffling."""
    rows = spark.range(5)
    results = rows.selectExpr("id AS race_id", "id AS driver_id", "id AS constructor_id", "1 AS grid",
                              "2 AS fastest_lap", "'1:30' AS time", "1.0 AS points", "1 AS position", "'d' AS file_date")
    races = rows.selectExpr("id AS race_id", "2020 AS race_year", "'r' AS name",
                            "timestamp'2020-01-01' AS race_timestamp", "id AS circuit_id")
    circuits = rows.selectExpr("id AS circuit_id", "'l' AS location")
    drivers = rows.selectExpr("id AS driver_id", "'n' AS name", "1 AS number", "'x' AS nationality")
    teams = rows.selectExpr("id AS constructor_id", "'t' AS name")
    for joined in (presentation.joined_race_results(results, races, circuits, drivers, teams),
                   presentation.scored_finishes(results, races, drivers, teams)):
        assert joined.count() == 5
        assert "SortMergeJoin [race_id#" in joined._jdf.queryExecution().sparkPlan().toString()
