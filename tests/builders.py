"""Small invented table folders for tests (every value here is made up)."""

from __future__ import annotations

import datetime as dt
import os

from burnlink import schemas

# Role table used by the invented folders: receipt +1, delivery -1, pool 0, bidirectional NULL.
ROLES = [
    (1, "Receipt", 1),
    (2, "Delivery", -1),
    (3, "Storage Injection", -1),
    (4, "Storage Withdrawal", 1),
    (5, "Pool", 0),
    (6, "Bidirectional", None),
]


def month_days(year: int, month: int, n: int = 1):
    return [dt.date(year, month, d + 1) for d in range(n)]


def ts(day: dt.date, hours: int = -16) -> dt.datetime:
    """A posting time relative to 00:00 UTC of `day` (default: the afternoon before)."""
    return dt.datetime(day.year, day.month, day.day) + dt.timedelta(hours=hours)


def write_tables(spark, folder: str, **tables) -> str:
    """Write each given table (a list of tuples) as <folder>/<name>.parquet; missing tables are empty."""
    os.makedirs(folder, exist_ok=True)
    tables.setdefault("roles", ROLES)
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def series_doc(points, lat="30.5", lon="-90.25", extra_series=False, bom=False) -> str:
    """A landed burn document body with the given [period, value] points (newest first)."""
    import json

    series = [{"series_id": "S", "lat": lat, "lon": lon, "start": points[-1][0] if points else None,
               "end": points[0][0] if points else None, "data": points}]
    if extra_series:
        series.append({"series_id": "OTHER", "data": [["201401", 999999]]})
    body = json.dumps({"request": {"command": "series"}, "series": series})
    return ("\ufeff" + body) if bom else body


def monthly_series(start: dt.date, values):
    """[period, value] pairs, newest first, for consecutive months from `start`."""
    out = []
    y, m = start.year, start.month
    for v in values:
        out.append([f"{y:04d}{m:02d}", v])
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return list(reversed(out))


def network_tables(seed: int = 7, n_months: int = 24):
    """An invented pipeline network: pipelines, locations with roles, plants, nominations and documents.

    Returns a dict of table rows for `write_tables`.
    """
    import random

    rng = random.Random(seed)
    locations, location_roles, nominations = [], [], []
    for loc in range(10, 34):
        pipeline = 1 + loc % 3
        locations.append((loc, pipeline, f"Point {loc}, Hub" if loc % 7 else None, loc % 4, "Cnty", "TX"))
        location_roles.append((loc * 10 + 2, loc, 2))
        if loc % 3 == 0:
            location_roles.append((loc * 10 + 1, loc, 1))
    start = dt.date(2015, 1, 1)
    days = []
    y, m = start.year, start.month
    for _ in range(n_months):
        days.append(dt.date(y, m, 1 + rng.randint(0, 20)))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    for lr, loc, role in location_roles:
        level = rng.uniform(50, 500)
        for d in days:
            for _ in range(rng.randint(0, 2)):
                vol = int(level * rng.uniform(0.3, 1.7))
                nn = None if rng.random() < 0.2 else rng.randint(0, 5)
                sched = None if rng.random() < 0.03 else vol
                nominations.append((d, lr, sched, nn, ts(d)))
    plants_map = {
        1: [10, 11],
        2: [12],
        3: [13, 14, 15],
        4: [15, 16],
        5: [17, 18, 19, 20],
        6: [21],
    }
    location_plants = [(loc, pid) for pid, locs in plants_map.items() for loc in locs]
    location_plants.append((12, 2))
    plants = [(pid, 1000 + pid, f"Plant {pid}") for pid in plants_map]
    plants.append((7, 1006, "Second id of plant code 1006"))
    location_plants.append((22, 7))
    docs = []
    per_loc_month = {}
    for d, lr, sched, nn, _ in nominations:
        loc = lr // 10
        key = (loc, dt.date(d.year, d.month, 1))
        sign = -1 if lr % 10 == 2 else 1
        if sched is not None and nn is not None:
            per_loc_month[key] = per_loc_month.get(key, 0) - (sched + nn) * sign
    for pid, locs in plants_map.items():
        if pid == 6:
            continue
        pts = []
        y, m = start.year, start.month
        for i in range(n_months):
            month = dt.date(y, m, 1)
            total = sum(per_loc_month.get((loc, month), 0) for loc in locs[:2])
            value = total * 1.1 + rng.uniform(-80, 80) * (pid % 3)
            if pid == 2 and i == 5:
                value = None
            pts.append([f"{y:04d}{m:02d}", value])
            m += 1
            if m == 13:
                y, m = y + 1, 1
        docs.append((1000 + pid, dt.datetime(2018, 10, 1), series_doc(list(reversed(pts)))))
    return dict(
        nominations=nominations,
        location_roles=location_roles,
        locations=locations,
        location_plants=location_plants,
        plants=plants,
        plant_series_docs=docs,
    )
