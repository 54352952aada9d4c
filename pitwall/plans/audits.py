"""Data audits of the feeds and the processed tables.

They find what the loaders silently accept: missing required fields, rows the
presentation joins would drop, namesakes that collide on name keys, re-sent
corrections and late deliveries.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import name_key, null_field_names
from pitwall.plans.ingestion import (PROCESSED_CIRCUITS_SQL, PROCESSED_CONSTRUCTORS_SQL,
                                     PROCESSED_DRIVERS_SQL, PROCESSED_RACES_SQL,
                                     PROCESSED_RESULTS_SQL)
from pitwall.sources.feeds import FEEDS


def _field(name: str) -> Column:
    return F.col(name)


def validate_feed(name: str, feed: DataFrame) -> DataFrame:
    """Nulls per batch in every field the feed declares required (one pass)."""
    spec = FEEDS[name]
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(_field(c).isNull()).alias(f"__n{i}") for i, c in enumerate(spec.required)]
    per_batch = feed.groupBy("file_date").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_rows"))
                      for i, c in enumerate(spec.required)])
    return per_batch.select(F.lit(name).alias("feed"), "file_date",
                            F.inline(pairs), F.col("__total").alias("total_rows"))


def validate_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, feed in feeds.items():
        part = validate_feed(name, feed)
        out = part if out is None else out.unionByName(part)
    return out


def flag_missing_required(df: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Add ``reason`` (required fields that are null, in order, joined by ',') and
    ``quarantined`` (reason is not null)."""
    reason = null_field_names([(c, _field(c)) for c in required])
    return df.withColumn("reason", reason).withColumn("quarantined",
                                                      F.col("reason").isNotNull())


def orphan_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                   drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Processed results whose race, circuit, driver or team is unknown."""
    race_keys = races.select(F.col("race_id").alias("__race"),
                             F.col("circuit_id").alias("__race_circuit")).distinct()
    circuit_keys = circuits.select(F.col("circuit_id").alias("__circuit")).distinct()
    driver_keys = drivers.select(F.col("driver_id").alias("__driver")).distinct()
    team_keys = constructors.select(F.col("constructor_id").alias("__team")).distinct()
    r = results.select("result_id", "race_id", "driver_id", "constructor_id", "file_date")
    j = (r.join(race_keys, r["race_id"] == race_keys["__race"], "left")
         .join(circuit_keys, F.col("__race_circuit") == circuit_keys["__circuit"], "left")
         .join(driver_keys, r["driver_id"] == driver_keys["__driver"], "left")
         .join(team_keys, r["constructor_id"] == team_keys["__team"], "left"))
    race_gap = F.col("__race").isNull()
    gaps = [("race", race_gap),
            ("circuit", ~race_gap & F.col("__circuit").isNull()),
            ("driver", F.col("__driver").isNull()),
            ("constructor", F.col("__team").isNull())]
    missing = F.concat_ws(",", *[F.when(g, F.lit(n)) for n, g in gaps])
    return (j.select("result_id", "race_id", "driver_id", "constructor_id", "file_date",
                     missing.alias("missing"))
            .where(F.col("missing") != ""))


def namesake_drivers(drivers: DataFrame) -> DataFrame:
    """Name keys (case, blank and Unicode-form blind) held by several driver ids."""
    keyed = (drivers.where(F.col("driverId").isNotNull())
             .select(name_key(F.col("name.forename"), F.col("name.surname")).alias("name_key"),
                     "driverId")
             .where(F.col("name_key").isNotNull()).distinct())
    return (keyed.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("driver_count"),
                 F.array_sort(F.collect_list("driverId")).alias("driver_ids"))
            .where(F.col("driver_count") >= 2))


def result_corrections(results: DataFrame) -> DataFrame:
    """Results re-sent under the same (resultId, raceId) with changed values, one row
    per delivery that differs from the previous one."""
    cols = FEEDS["results"].columns
    rows = results.where(F.col("resultId").isNotNull() & F.col("raceId").isNotNull()).distinct()
    # A result is delivered a handful of times at most, so each window is small.
    w = Window.partitionBy("resultId", "raceId").orderBy("file_date")
    prev = rows.select(*cols, "file_date",
                       *[F.lag(c).over(w).alias(f"__prev_{c}") for c in cols + ["file_date"]])
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"__prev_{c}")), F.lit(c))
                                 for c in sorted(cols)]), lambda x: x.isNotNull())
    out = prev.where(F.col("__prev_file_date").isNotNull()).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("__prev_file_date").alias("from_file_date"), F.col("file_date").alias("to_file_date"),
        F.col("__prev_position").alias("old_position"), F.col("position").alias("new_position"),
        F.col("__prev_points").alias("old_points"), F.col("points").alias("new_points"),
        changed.alias("changed_columns"))
    return out.where(F.size("changed_columns") > 0)


def late_fact_rows(facts: dict[str, DataFrame]) -> DataFrame:
    """Fact rows that arrived in a later batch than their race's first facts."""
    counts = None
    for name, feed in facts.items():
        c = (feed.where(F.col("raceId").isNotNull())
             .groupBy("raceId", "file_date").agg(F.count(F.lit(1)).alias("late_rows"))
             .withColumn("feed", F.lit(name)))
        counts = c if counts is None else counts.unionByName(c)
    first = counts.groupBy(F.col("raceId").alias("__race")).agg(
        F.min("file_date").alias("first_file_date"))
    j = counts.join(first, counts["raceId"] == first["__race"])
    return j.where(F.col("file_date") > F.col("first_file_date")).select(
        "feed", F.col("raceId").alias("race_id"), "file_date", "first_file_date", "late_rows")


def race_batch_windows(races: DataFrame, results: DataFrame, start: datetime,
                       end: datetime, interval: timedelta) -> DataFrame:
    """Races held during the schedule, their weekly window and the batch that
    first delivered their results."""
    start_s = int(start.timestamp())
    end_s = int(end.timestamp())
    step = int(interval.total_seconds())
    # The race date taken as 00:00 UTC, as epoch seconds (independent of the session zone).
    day_s = F.unix_date("date").cast("long") * 86400
    held = (races.where(F.col("raceId").isNotNull() & F.col("date").isNotNull())
            .select("raceId", "date", day_s.alias("__s")).distinct()
            .where((F.col("__s") >= start_s) & (F.col("__s") < end_s)))
    window_end_s = F.lit(start_s) + (F.floor((F.col("__s") - start_s) / step) + 1) * step
    held = held.withColumn("window_end", F.date_format(
        F.date_from_unix_date(F.floor(window_end_s / 86400).cast("int")), "yyyy-MM-dd"))
    first = (results.where(F.col("raceId").isNotNull()).groupBy(F.col("raceId").alias("__race"))
             .agg(F.min("file_date").alias("first_results_batch")))
    j = held.join(first, held["raceId"] == first["__race"], "left")
    return j.select(F.col("raceId").alias("race_id"), F.col("date").alias("race_date"),
                    "window_end", "first_results_batch",
                    F.coalesce(F.col("first_results_batch") == F.col("window_end"),
                               F.lit(False)).alias("on_time"))


# -- SQL stating the results (DuckDB, over the feed tables as views) ---------------

def _validate_sql() -> str:
    parts = []
    for name, spec in FEEDS.items():
        for column in spec.required:
            parts.append(
                f"SELECT '{name}' AS feed, file_date, '{column}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS null_rows, "
                f"CAST(count(*) AS BIGINT) AS total_rows FROM {name} GROUP BY file_date")
    return "\nUNION ALL\n".join(parts)


# Nulls per batch in every required field of every feed.
VALIDATE_FEEDS_SQL = _validate_sql()

# Every results row with the required fields it lacks.
QUARANTINE_BAD_RESULTS_SQL = f"""
SELECT *, reason IS NOT NULL AS quarantined, reason FROM (
  SELECT *, nullif(concat_ws(',', {", ".join(
      f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in FEEDS['results'].required)}), '') AS reason
  FROM results)
"""

# Namesakes among the latest drivers snapshot.
NAMESAKE_DRIVERS_SQL = """
SELECT name_key, count(*) AS driver_count, list_sort(list(driverId)) AS driver_ids
FROM (
  SELECT DISTINCT lower(trim(regexp_replace(nfc_normalize(name.forename || ' ' || name.surname),
                                            '\\s+', ' ', 'g'))) AS name_key, driverId
  FROM drivers
  WHERE file_date = (SELECT max(file_date) FROM drivers) AND driverId IS NOT NULL)
WHERE name_key IS NOT NULL
GROUP BY name_key HAVING count(*) >= 2
"""


def _history_sql(feed: str) -> str:
    cols = FEEDS[feed].columns
    key, attrs = cols[0], cols[1:]
    part = ", ".join(cols)
    return f"""
WITH b AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS bn
           FROM (SELECT DISTINCT file_date FROM {feed})),
r AS (SELECT DISTINCT {part}, file_date FROM {feed} WHERE {key} IS NOT NULL),
x AS (SELECT r.*, b.bn, b.bn - row_number() OVER (PARTITION BY {part} ORDER BY b.bn) AS island
      FROM r JOIN b USING (file_date)),
runs AS (SELECT {part}, min(bn) AS f, max(bn) AS t FROM x GROUP BY {part}, island)
SELECT {", ".join("runs." + c for c in cols)}, b1.file_date AS valid_from,
       b2.file_date AS valid_to, b2.file_date IS NULL AS is_current
FROM runs JOIN b b1 ON b1.bn = runs.f LEFT JOIN b b2 ON b2.bn = runs.t + 1
"""


# Versions of each driver / constructor across the batch snapshots.
DRIVER_HISTORY_SQL = _history_sql("drivers")
CONSTRUCTOR_HISTORY_SQL = _history_sql("constructors")


def _corrections_sql() -> str:
    cols = FEEDS["results"].columns
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in cols + ["file_date"])
    changes = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END"
                        for c in sorted(cols))
    return f"""
WITH r AS (SELECT DISTINCT * FROM results WHERE resultId IS NOT NULL AND raceId IS NOT NULL),
p AS (SELECT *, {lags} FROM r WINDOW w AS (PARTITION BY resultId, raceId ORDER BY file_date)),
c AS (SELECT *, list_sort(list_filter([{changes}], lambda x: x IS NOT NULL)) AS changed_columns
      FROM p WHERE p_file_date IS NOT NULL)
SELECT resultId AS result_id, raceId AS race_id, p_file_date AS from_file_date,
       file_date AS to_file_date, p_position AS old_position, position AS new_position,
       p_points AS old_points, points AS new_points, changed_columns
FROM c WHERE len(changed_columns) > 0
"""


# Results re-sent under the same key with changed values.
RESULT_CORRECTIONS_SQL = _corrections_sql()

# Fact rows delivered after their race's first batch.
LATE_FACT_ROWS_SQL = "WITH c AS (" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feed, raceId, file_date, count(*) AS n FROM {f} "
    "WHERE raceId IS NOT NULL GROUP BY raceId, file_date"
    for f in ("results", "pit_stops", "lap_times", "qualifying")) + """),
f AS (SELECT raceId, min(file_date) AS first_file_date FROM c GROUP BY raceId)
SELECT feed, raceId AS race_id, file_date, first_file_date, CAST(n AS BIGINT) AS late_rows
FROM c JOIN f USING (raceId) WHERE file_date > first_file_date
"""

# Races of the latest calendar held within the weekly schedule (168-hour windows from
# 2021-03-14 22:00 UTC, epoch second 1615759200, to 2021-04-25 22:00 UTC).
RACE_BATCH_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT raceId, date,
                  date_diff('second', TIMESTAMP '1970-01-01', CAST(date AS TIMESTAMP)) AS s
           FROM races WHERE file_date = (SELECT max(file_date) FROM races)
             AND raceId IS NOT NULL AND date IS NOT NULL),
w AS (SELECT raceId, date,
             1615759200 + (CAST(floor((s - 1615759200) / 604800) AS BIGINT) + 1) * 604800 AS e
      FROM r WHERE s >= 1615759200 AND s < 1619388000),
f AS (SELECT raceId, min(file_date) AS first_results_batch FROM results
      WHERE raceId IS NOT NULL GROUP BY raceId)
SELECT w.raceId AS race_id, w.date AS race_date,
       strftime(DATE '1970-01-01' + CAST(floor(e / 86400) AS INTEGER), '%Y-%m-%d') AS window_end,
       f.first_results_batch,
       coalesce(f.first_results_batch = strftime(DATE '1970-01-01'
                + CAST(floor(e / 86400) AS INTEGER), '%Y-%m-%d'), false) AS on_time
FROM w LEFT JOIN f USING (raceId)
"""

# Processed results with an unknown race, circuit, driver or team.
ORPHAN_RESULTS_SQL = f"""
WITH r AS ({PROCESSED_RESULTS_SQL}),
ra AS (SELECT DISTINCT race_id, circuit_id FROM ({PROCESSED_RACES_SQL})),
c AS (SELECT DISTINCT circuit_id FROM ({PROCESSED_CIRCUITS_SQL})),
d AS (SELECT DISTINCT driver_id FROM ({PROCESSED_DRIVERS_SQL})),
t AS (SELECT DISTINCT constructor_id FROM ({PROCESSED_CONSTRUCTORS_SQL})),
j AS (
  SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id, r.file_date,
         concat_ws(',', CASE WHEN ra.race_id IS NULL THEN 'race' END,
                        CASE WHEN ra.race_id IS NOT NULL AND c.circuit_id IS NULL
                             THEN 'circuit' END,
                        CASE WHEN d.driver_id IS NULL THEN 'driver' END,
                        CASE WHEN t.constructor_id IS NULL THEN 'constructor' END) AS missing
  FROM r LEFT JOIN ra ON r.race_id = ra.race_id
         LEFT JOIN c ON ra.circuit_id = c.circuit_id
         LEFT JOIN d ON r.driver_id = d.driver_id
         LEFT JOIN t ON r.constructor_id = t.constructor_id)
SELECT * FROM j WHERE missing <> ''
"""
