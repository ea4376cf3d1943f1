"""A plain-Python model of the load path, written straight from its rules.

It runs over collected rows of small tables and serves as the brute-force
oracle for the Spark operators that have no SQL statement.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

DAY = dt.timedelta(days=1)
SENTINEL = dt.date(1900, 1, 1)


def parse_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return dt.datetime.strptime(t, "%Y-%m-%d").date()
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t):
            return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").date()
        if re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", t):
            return dt.datetime.strptime(t, "%d-%m-%Y").date()
    except ValueError:
        return None
    return None


def parse_price(label, strip_separators=False):
    if label is None:
        return None
    t = label.replace("US dollars", "").strip(" ")
    if strip_separators:
        t = t.replace(",", "")
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", t):
        return None
    v = int(t.split(".")[0])
    return v if v < 2**63 else None


def lowest_price(a, b):
    pa, pb = parse_price(a), parse_price(b)
    if pa is None or pb is None:
        return 0, False
    return min(pa, pb), True


def min_id(rows, key):
    out = {}
    for r in rows:
        k = r[key]
        if k is None:
            continue
        out[k] = min(out.get(k, r["id"]), r["id"])
    return out


class LoadModel:
    """Readings, lookups and the fact, as lists of dicts."""

    def __init__(self, quotes, airports, airlines, cabins, currencies, zone_airports, fact):
        self.quotes = quotes
        self.airport_id = min_id(airports, "code")
        self.cabin_id = min_id(cabins, "name")
        self.usd = min_id(currencies, "code").get("USD")
        self.airline_name = {}
        for a in airlines:
            self.airline_name.setdefault(a["id"], a["name"])
        self.zone = {}
        for z in zone_airports:
            k = (z["airline_id"], z["depart_airport_set"], z["arrive_airport_set"])
            if None in k:
                continue
            self.zone[k] = min(self.zone.get(k, z["zone_id"]), z["zone_id"])
        self.fact = fact
        self._run()

    def _run(self):
        best = {}
        for q in self.quotes:
            k = (q["request_id"], q["step"])
            if k not in best or q["seq"] < best[k]["seq"]:
                best[k] = q
        by_req = defaultdict(list)
        for q in best.values():
            by_req[q["request_id"]].append(q)
        self.steps = {}
        self.stop_today = {}
        self.stop_fail = {}
        self.status = {}
        self.reason = {}
        self.attrs = {}
        for rid, qs in by_req.items():
            qs.sort(key=lambda q: q["step"])
            last, fails, stop_fail = None, 0, None
            out = []
            for q in qs:
                d, r = parse_date(q["dept_date_raw"]), parse_date(q["return_date_raw"])
                if d is not None and r is not None and (last is None or d != last):
                    dept, ret, ok = d, r, True
                else:
                    dept = last - DAY if last is not None else q["sample_date"]
                    ret, ok = dept, False
                last = dept
                fails = 0 if q["nav_ok"] else fails + 1
                if stop_fail is None and fails >= 3:
                    stop_fail = q["step"]
                out.append(dict(q, dept_date=dept, return_date=ret, date_ok=ok))
            self.steps[rid] = out
            today = [s["step"] for s in out if not s["nav_ok"] and s["dept_date"] == s["sample_date"]]
            self.stop_today[rid] = min(today) if today else None
            self.stop_fail[rid] = stop_fail
            a = {k: min(q[k] for q in qs if q[k] is not None) if any(q[k] is not None for q in qs) else None
                 for k in ("airline_id", "depart", "arrive", "cabin")}
            self.attrs[rid] = a
            if a["airline_id"] not in self.airline_name:
                reason = "airline"
            elif a["depart"] not in self.airport_id or a["arrive"] not in self.airport_id:
                reason = "airport"
            elif a["cabin"] not in self.cabin_id:
                reason = "cabin"
            elif self.usd is None:
                reason = "currency"
            else:
                reason = None
            self.reason[rid] = reason
            self.status[rid] = "rejected" if reason else "accepted"
        self.candidates = []
        for rid, out in self.steps.items():
            if self.status[rid] != "accepted":
                continue
            stops = [s for s in (self.stop_today[rid], self.stop_fail[rid]) if s is not None]
            stop = min(stops) if stops else None
            seen = set()
            a = self.attrs[rid]
            for s in out:
                if stop is not None and s["step"] >= stop:
                    break
                if not s["nav_ok"]:
                    continue
                if s["dept_date"] in seen:
                    continue
                seen.add(s["dept_date"])
                if s["dept_date"] == SENTINEL:
                    continue
                fare, ok = lowest_price(s["first_label"], s["second_label"])
                self.candidates.append(
                    dict(
                        request_id=rid,
                        step=s["step"],
                        seq=s["seq"],
                        airline_id=a["airline_id"],
                        dept_arpt_id=self.airport_id[a["depart"]],
                        arrv_arpt_id=self.airport_id[a["arrive"]],
                        cabin_id=self.cabin_id[a["cabin"]],
                        currency_id=self.usd,
                        zone_id=self.zone.get((a["airline_id"], a["depart"], a["arrive"])),
                        cabin=a["cabin"],
                        airline_name=self.airline_name[a["airline_id"]],
                        sample_date=s["sample_date"],
                        dept_date=s["dept_date"],
                        return_date=s["return_date"],
                        fare=fare,
                        price_ok=ok,
                        date_ok=s["date_ok"],
                    )
                )
        win = {}
        for c in self.candidates:
            k = (c["dept_date"], c["dept_arpt_id"], c["arrv_arpt_id"], c["cabin_id"])
            if k not in win or c["seq"] < win[k]["seq"]:
                win[k] = c
        self.winners = list(win.values())
        stored = {
            (f["dept_datetime"], f["dept_arpt_id"], f["arrv_arpt_id"], f["cabin_id"]) for f in self.fact
        }
        self.inserted = [
            c
            for c in self.winners
            if (dt.datetime.combine(c["dept_date"], dt.time()), c["dept_arpt_id"], c["arrv_arpt_id"], c["cabin_id"])
            not in stored
        ]
        base = max([f["id"] for f in self.fact if f["id"] is not None], default=0)
        self.ids = {}
        for i, c in enumerate(sorted(self.inserted, key=lambda c: (c["request_id"], c["step"]))):
            self.ids[(c["request_id"], c["step"])] = base + i + 1
