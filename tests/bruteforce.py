"""Row-by-row Python versions of the jobs, written straight from their definitions, for tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math

import numpy as np

from builders import ROLES

START, END = dt.date(2014, 1, 1), dt.date(2018, 5, 31)


def master(t):
    sign = {r[0]: r[2] for r in ROLES}
    lr = {r[0]: (r[1], r[2]) for r in t["location_roles"]}
    codes = {p[0]: p[1] for p in t["plants"]}
    bridge = [(loc, codes[pid]) for loc, pid in t["location_plants"] if pid in codes]
    out = {}
    for d, lrid, s, nn, _ in t["nominations"]:
        if not (START <= d <= END) or lrid not in lr:
            continue
        loc, role = lr[lrid]
        sg = sign[role]
        v = None if s is None or nn is None or sg is None else -(s + nn) * sg
        for bl, code in bridge:
            if bl == loc:
                key = (dt.date(d.year, d.month, 1), loc, code)
                cur = out.get(key, "absent")
                out[key] = v if cur == "absent" or cur is None else (cur if v is None else cur + v)
    return out


def reported(t):
    latest = {}
    for code, fetched, body in t["plant_series_docs"]:
        if code not in latest or fetched > latest[code][0]:
            latest[code] = (fetched, body)
    out = {}
    for code, (_, body) in latest.items():
        doc = json.loads(body.lstrip("\ufeff"))
        for period, value in doc["series"][0]["data"]:
            m = dt.date(int(period[:4]), int(period[4:6]), 1)
            out.setdefault((code, m), None if value is None else float(value))
    return out


def score(pairs):
    """Guarded R-squared of (x, y) pairs: (n, r2, unscored)."""
    if not pairs:
        return 0, None, False
    if any(x is None or (isinstance(x, float) and math.isnan(x)) for x, _ in pairs):
        return len(pairs), None, True
    xs = np.array([p[0] for p in pairs], float)
    ys = np.array([p[1] for p in pairs], float)
    if xs.min() == xs.max() or ys.min() == ys.max():
        return len(pairs), 0.0, False
    return len(pairs), float(np.corrcoef(xs, ys)[0, 1] ** 2), False


def series_of(m, code, locs):
    """Monthly sum of the non-NULL master values of `locs` for plant `code` (NULL if all NULL)."""
    out = {}
    for (month, loc, c), v in m.items():
        if c == code and loc in locs:
            cur = out.get(month, "absent")
            out[month] = v if cur == "absent" or cur is None else (cur if v is None else cur + v)
    return out


def aligned_pairs(series, rep, code):
    return [(rep[(code, month)], v) for month, v in sorted(series.items()) if v is not None and (code, month) in rep]


def plant_locations(m):
    locs = {}
    for (_, loc, code) in m:
        locs.setdefault(code, set()).add(loc)
    return locs


def best_subsets(m, rep):
    out = {}
    for code, locs in plant_locations(m).items():
        best = None
        for k in range(1, len(locs) + 1):
            for subset in itertools.combinations(sorted(locs), k):
                n, r2, _ = score(aligned_pairs(series_of(m, code, set(subset)), rep, code))
                if r2 is None:
                    continue
                key = (-r2, k, list(subset))
                if best is None or key < best[0]:
                    best = (key, n, r2, subset)
        if best is not None:
            out[code] = (";".join(map(str, best[3])), len(best[3]), best[1], best[2])
    return out


def leave_one_out(m, rep):
    out = {}
    for code, locs in plant_locations(m).items():
        if len(locs) < 2:
            continue
        for d in locs:
            n, r2, _ = score(aligned_pairs(series_of(m, code, locs - {d}), rep, code))
            out[(code, d)] = (n, r2)
    return out


def components(t):
    codes = {p[0]: p[1] for p in t["plants"]}
    edges = [(loc, codes[pid]) for loc, pid in t["location_plants"] if pid in codes]
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for loc, code in edges:
        parent[find(("l", loc))] = find(("p", code))
    groups = {}
    for loc, code in edges:
        groups.setdefault(find(("p", code)), set()).add(("p", code))
        groups[find(("p", code))].add(("l", loc))
    out = {}
    for members in groups.values():
        plants = sorted(v for k, v in members if k == "p")
        locs = {v for k, v in members if k == "l"}
        for p in plants:
            out[p] = (plants[0], len(plants), len(locs))
    return out


def location_series(t):
    sign = {r[0]: r[2] for r in ROLES}
    lr = {r[0]: (r[1], r[2]) for r in t["location_roles"]}
    out = {}
    for d, lrid, s, nn, _ in t["nominations"]:
        if not (START <= d <= END) or lrid not in lr:
            continue
        loc, role = lr[lrid]
        sg = sign[role]
        v = None if s is None or nn is None or sg is None else -(s + nn) * sg
        key = (loc, dt.date(d.year, d.month, 1))
        cur = out.get(key, "absent")
        out[key] = v if cur == "absent" or cur is None else (cur if v is None else cur + v)
    return out


def candidates(t, m):
    pipe = {row[0]: row[1] for row in t["locations"]}
    locs = plant_locations(m)
    out = {}
    for code, own in locs.items():
        pipes = {pipe[loc] for loc in own if loc in pipe}
        out[code] = sorted(loc for loc, p in pipe.items() if p in pipes and loc not in own)
    return out


def greedy(t, m, rep, min_gain=0.01):
    ls = location_series(t)
    cands = candidates(t, m)
    out = {}
    for code, own in plant_locations(m).items():
        base = series_of(m, code, own)
        n, r2, _ = score(aligned_pairs(base, rep, code))
        if r2 is None:
            continue
        steps = [(0, None, r2)]
        current, added = dict(base), []
        while True:
            best = None
            for c in cands[code]:
                if c in added:
                    continue
                trial = dict(current)
                for (loc, month), v in ls.items():
                    if loc == c:
                        cur = trial.get(month, "absent")
                        trial[month] = v if cur == "absent" or cur is None else (cur if v is None else cur + v)
                _, r, _ = score(aligned_pairs(trial, rep, code))
                if r is not None and (best is None or (r, -c) > (best[0], -best[1])):
                    best = (r, c, trial)
            if best is None or best[0] < steps[-1][2] + min_gain:
                break
            added.append(best[1])
            current = best[2]
            steps.append((len(steps), best[1], best[0]))
        out[code] = steps
    return out
