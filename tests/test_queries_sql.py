"""Jobs against DuckDB SQL that states their result, on the odd tables (nulls,
repeated rows, repeated keys, a rejected batch)."""

from __future__ import annotations

import pytest

from pitwall import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck_over

LINEAGE = ("data_source", "ingestion_date")


def test_sorted_outputs_keep_their_order(spark, odd_dir):
    rows = jobs.audit_rows_per_race(spark, odd_dir).collect()
    ids = [r.race_id for r in rows if r.race_id is not None]
    assert ids == sorted(ids, reverse=True)
    dup = [(r.race_id, r.driver_id) for r in jobs.audit_duplicate_keys(spark, odd_dir).collect()
           if r.race_id is not None and r.driver_id is not None]
    assert dup == sorted(dup, key=lambda k: (k[0], -k[1]))


def test_upsert_selected_columns(spark, odd_dir):
    """Matched stored rows take the new position, positionText and points and get
    an update time; other columns and unmatched rows stay; new rows are inserted
    without an update time."""
    df = jobs.upsert_selected_columns(spark, odd_dir)
    cols = [c for c in df.columns if c != "updated_date"]
    got = df.select(*cols, df["updated_date"].isNotNull().alias("updated")).collect()
    expected = duck_over(odd_dir).sql("""
        WITH t AS (SELECT DISTINCT * FROM results
                   WHERE file_date = (SELECT min(file_date) FROM results)),
        s AS (SELECT DISTINCT * FROM results WHERE file_date = (SELECT max(file_date) FROM results))
        SELECT t.*, false FROM t WHERE NOT EXISTS (
          SELECT 1 FROM s WHERE t.resultId = s.resultId AND t.raceId = s.raceId)
        UNION ALL
        SELECT t.* REPLACE (m.position AS position, m.positionText AS positionText,
                            m.points AS points), true
        FROM t JOIN s m ON t.resultId = m.resultId AND t.raceId = m.raceId
        UNION ALL
        SELECT s.*, false FROM s WHERE NOT EXISTS (
          SELECT 1 FROM t WHERE t.resultId = s.resultId AND t.raceId = s.raceId)
    """).fetchall()
    assert_same_rows(got, expected)
