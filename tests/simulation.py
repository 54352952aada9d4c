"""A brute-force, row-by-row simulation of the batch pipeline in plain Python.

It applies every batch oldest first with MERGE semantics (a matched stored row
is replaced, unmatched rows are kept or inserted, a null key never matches, and
two source rows matching one stored row reject the batch), to check the Spark
jobs against an independent implementation.
"""

from __future__ import annotations

import datetime
import re
from collections import defaultdict

from tests.conftest import FEED_NAMES, duck_over


class Rejected(Exception):
    pass


def load_feeds(folder: str) -> dict[str, list[dict]]:
    con = duck_over(folder)
    out = {}
    for name in FEED_NAMES:
        rel = con.sql(f"SELECT * FROM {name}")
        cols = rel.columns
        out[name] = [dict(zip(cols, r)) for r in rel.fetchall()]
    return out


def keyof(row, key):
    k = tuple(row[c] for c in key)
    return None if any(v is None for v in k) else k


def merge_all(target, source, key):
    if target is None:
        return list(source)
    by_key = defaultdict(list)
    for r in source:
        k = keyof(r, key)
        if k is not None:
            by_key[k].append(r)
    stored = {keyof(r, key) for r in target} - {None}
    if any(len(v) > 1 and k in stored for k, v in by_key.items()):
        raise Rejected
    out = [by_key[keyof(r, key)][0] if keyof(r, key) in by_key else r for r in target]
    out += [r for r in source if keyof(r, key) is None or keyof(r, key) not in stored]
    return out


def merge_selected(target, source, key, update, now):
    if target is None:
        return [dict(r, created_date=now, updated_date=None) for r in source]
    by_key = defaultdict(list)
    for r in source:
        k = keyof(r, key)
        if k is not None:
            by_key[k].append(r)
    stored = {keyof(r, key) for r in target} - {None}
    if any(len(v) > 1 and k in stored for k, v in by_key.items()):
        raise Rejected
    out = []
    for r in target:
        k = keyof(r, key)
        if k in by_key:
            s = by_key[k][0]
            r = dict(r, **{c: s[c] for c in update}, updated_date=now)
        out.append(r)
    out += [dict(r, created_date=now, updated_date=None) for r in source
            if keyof(r, key) is None or keyof(r, key) not in stored]
    return out


CLOCK = re.compile(r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$")


def start_time(date, time):
    if date is None or time is None or not CLOCK.match(time):
        return None
    h, m, s = (int(x) for x in time.split(":"))
    return datetime.datetime(date.year, date.month, date.day, h, m, s)


def dedup(rows):
    best = {}
    for r in rows:
        k = (r["raceId"], r["driverId"])
        rank = (r["resultId"] is None, r["resultId"] or 0)
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)
    return [r for _, r in best.values()]


def better(a, b):
    """Whether key a ranks strictly ahead of key b (descending, nulls last)."""
    for x, y in zip(a, b):
        if x == y:
            continue
        if x is None:
            return False
        if y is None:
            return True
        return x > y
    return False


def standings(rows, by):
    groups = defaultdict(lambda: [None, 0])
    for r in rows:
        g = groups[tuple(r[c] for c in ["race_year", *by])]
        if r["points"] is not None:
            g[0] = (g[0] or 0.0) + float(r["points"])
        g[1] += 1 if r["position"] == 1 else 0
    out = []
    for k, (pts, wins) in groups.items():
        out.append(dict(zip(["race_year", *by], k), total_points=pts, wins=wins))
    for r in out:
        r["rank"] = 1 + sum(1 for o in out if o["race_year"] == r["race_year"]
                            and better((o["total_points"], o["wins"]),
                                       (r["total_points"], r["wins"])))
    return out


def name(driver):
    n = driver["name"]
    if n is None or n["forename"] is None or n["surname"] is None:
        return None
    return n["forename"] + " " + n["surname"]


def joined(results, batch):
    """Results joined row by row to the attributes that a batch's dimensions give them."""
    races, circuits = batch["races"], batch["circuits"]
    drivers, teams = batch["drivers"], batch["constructors"]
    out = []
    for r in results:
        for ra in races:
            if ra["raceId"] != r["race_id"] or r["race_id"] is None:
                continue
            for c in circuits:
                if c["circuitId"] != ra["circuitId"] or ra["circuitId"] is None:
                    continue
                for dr in drivers:
                    if dr["driverId"] != r["driver_id"] or r["driver_id"] is None:
                        continue
                    for t in teams:
                        if t["constructorId"] != r["constructor_id"] or t["constructorId"] is None:
                            continue
                        out.append(dict(
                            race_id=r["race_id"], race_year=ra["year"], race_name=ra["name"],
                            race_date=start_time(ra["date"], ra["time"]),
                            circuit_location=c["location"], driver_name=name(dr),
                            driver_number=dr["number"], driver_nationality=dr["nationality"],
                            team=t["name"], grid=r["grid"], fastest_lap=r["fastest_lap"],
                            race_time=r["time"], points=r["points"], position=r["position"],
                            file_date=r["file_date"]))
    return out


def simulate(feeds: dict[str, list[dict]]) -> dict[str, list[dict]]:
    dates = sorted({r["file_date"] for rows in feeds.values() for r in rows})
    results = race_results = d_stand = c_stand = calc = None
    for step, d in enumerate(dates):
        now = step
        batch = {n: [r for r in rows if r["file_date"] == d] for n, rows in feeds.items()}
        src = [dict(result_id=r["resultId"], race_id=r["raceId"], driver_id=r["driverId"],
                    constructor_id=r["constructorId"], grid=r["grid"], position=r["position"],
                    points=r["points"], fastest_lap=r["fastestLap"], time=r["time"],
                    file_date=d) for r in dedup(batch["results"])]
        results = merge_all(results, src, ["result_id", "race_id"])
        races = batch["races"]
        drivers, teams = batch["drivers"], batch["constructors"]
        todays = [r for r in results if r["file_date"] == d]
        rr_src = joined(todays, batch)
        try:
            race_results = merge_all(race_results, rr_src, ["driver_name", "race_id"])
            seasons = {r["race_year"] for r in race_results
                       if r["file_date"] == d and r["race_year"] is not None}
            rows = [r for r in race_results if r["race_year"] in seasons]
            try:
                d_stand = merge_all(d_stand, standings(rows, ["driver_name", "driver_nationality"]),
                                    ["driver_name", "race_year"])
            except Rejected:
                pass
            try:
                c_stand = merge_all(c_stand, standings(rows, ["team"]), ["team", "race_year"])
            except Rejected:
                pass
        except Rejected:
            pass
        scored = []
        for r in todays:
            if r["position"] is None or r["position"] > 10:
                continue
            for dr in drivers:
                if dr["driverId"] != r["driver_id"] or r["driver_id"] is None:
                    continue
                for t in teams:
                    if t["constructorId"] != r["constructor_id"] or r["constructor_id"] is None:
                        continue
                    for ra in races:
                        if ra["raceId"] != r["race_id"] or r["race_id"] is None:
                            continue
                        pts = None if r["points"] is None else int(r["points"])
                        scored.append(dict(race_year=ra["year"], team_name=t["name"],
                                           driver_id=r["driver_id"], driver_name=name(dr),
                                           race_id=r["race_id"], position=r["position"],
                                           points=pts, calculated_points=11 - r["position"]))
        try:
            calc = merge_selected(calc, scored, ["driver_id", "race_id"],
                                  ["position", "points", "calculated_points"], now)
        except Rejected:
            pass
    return {"results": results, "race_results": race_results or [],
            "driver_standings": d_stand or [], "constructor_standings": c_stand or [],
            "calculated_race_results": calc or [], "rebuilt": joined(results, batch)}


def dominance(calc, entity, min_rows, years=None):
    groups = defaultdict(list)
    for r in calc:
        if years and not (r["race_year"] is not None and years[0] <= r["race_year"] <= years[1]):
            continue
        groups[r[entity]].append(r["calculated_points"])
    return [(k, len(v), sum(v), sum(v) / len(v)) for k, v in groups.items() if len(v) >= min_rows]


def ranked(calc, entity, min_rows):
    rows = dominance(calc, entity, min_rows)
    return [(*r, 1 + sum(1 for o in rows if o[3] > r[3])) for r in rows]


def trend(calc, entity, min_rows, top):
    chosen = {r[0] for r in ranked(calc, entity, min_rows) if r[4] <= top and r[0] is not None}
    groups = defaultdict(list)
    for r in calc:
        if r[entity] in chosen:
            groups[(r["race_year"], r[entity])].append(r["calculated_points"])
    return [(y, n, len(v), sum(v), sum(v) / len(v)) for (y, n), v in groups.items()]
