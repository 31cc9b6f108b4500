"""Brute-force, one-batch-at-a-time simulations used as references by the tests.

They follow the loading rules literally, in plain Python, over silver rows
collected from small inputs.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

OPEN_END = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def lookback(mark):
    day = _utc(mark).date() - dt.timedelta(days=1)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def simulate_dim_product(pizzas, recipes):
    """Versions after one load per batch.  ``pizzas``/``recipes`` are dicts of silver rows."""
    loads = sorted({_utc(r["TT_INGESTION"]) for r in pizzas + recipes})
    prow = defaultdict(dict)
    for r in pizzas:
        prow[r["CD_PIZZA"]][_utc(r["TT_INGESTION"])] = r
    rrow = defaultdict(dict)
    for r in recipes:
        rrow[r["CD_PIZZA_TYPE"]][_utc(r["TT_INGESTION"])] = r
    first = {p: min(rows) for p, rows in prow.items()}

    def in_force(rows, t):
        stamps = [s for s in rows if s <= t]
        return (max(stamps), rows[max(stamps)]) if stamps else (None, None)

    versions, open_v, next_key = [], {}, 1
    for x in loads:
        opened = []
        for p in prow:
            if x < first[p]:
                continue
            _, prod = in_force(prow[p], x)
            _, before = in_force(prow[p], x - dt.timedelta(microseconds=1))
            ptype = prod["CD_PIZZA_TYPE"]
            r_at, rec = in_force(rrow.get(ptype, {}), x)
            if before is not None:
                if r_at != x and before["CD_PIZZA_TYPE"] == ptype:
                    continue
                r_at = x
                if (rec["CT_PIZZA_CATEGORY"] if rec else None) == open_v[p]["CT_PIZZA_CATEGORY"]:
                    continue
            opened.append({
                "CD_SOURCE_PIZZA_CODE": p,
                "CD_PIZZA_TYPE": ptype,
                "CT_SIZE": prod["CT_SIZE"],
                "NM_PIZZA_NAME": rec["NM_PIZZA_NAME"] if rec else None,
                "CT_PIZZA_CATEGORY": rec["CT_PIZZA_CATEGORY"] if rec else None,
                "DT_EFFECTIVE_DATE": r_at if r_at is not None else x,
                "OPENED_AT": x,
            })
        opened.sort(key=lambda v: ((v["CD_PIZZA_TYPE"] is not None, v["CD_PIZZA_TYPE"] or ""),
                                   v["CD_SOURCE_PIZZA_CODE"], v["DT_EFFECTIVE_DATE"]))
        for v in opened:
            v["CD_PIZZA"] = next_key
            next_key += 1
            p = v["CD_SOURCE_PIZZA_CODE"]
            if p in open_v:
                open_v[p]["EXPIRATION_DATE"] = v["DT_EFFECTIVE_DATE"]
                open_v[p]["CURRENT_INDICATOR"] = 0
                v["CD_DURABLE_PIZZA"] = open_v[p]["CD_DURABLE_PIZZA"]
            else:
                v["CD_DURABLE_PIZZA"] = v["CD_PIZZA"]
            v["EXPIRATION_DATE"] = OPEN_END
            v["CURRENT_INDICATOR"] = 1
            open_v[p] = v
            versions.append(v)
    return versions


def simulate_fact(lines, orders, pizzas, versions):
    """Fact rows after one incremental load per batch (rules applied literally)."""
    loads = sorted({_utc(r["TT_INGESTION"]) for r in lines + orders + pizzas} | {v["OPENED_AT"] for v in versions})
    by_line = defaultdict(dict)
    for r in lines:
        by_line[r["CD_ORDER_DETAILS"]][_utc(r["TT_INGESTION"])] = r
    hdr = defaultdict(dict)
    for r in orders:
        hdr[r["CD_ORDER"]][_utc(r["TT_INGESTION"])] = r
    price = defaultdict(dict)
    for r in pizzas:
        price[r["CD_PIZZA"]][_utc(r["TT_INGESTION"])] = r["FT_PRICE"]
    ver = defaultdict(list)
    for v in versions:
        ver[v["CD_SOURCE_PIZZA_CODE"]].append(v)
    rows_sorted = sorted(((_utc(r["TT_INGESTION"]), r["CD_ORDER_DETAILS"]) for r in lines))

    def latest(d, t):
        stamps = [s for s in d if s <= t]
        return d[max(stamps)] if stamps else None

    fact, mark = {}, None
    for x in loads:
        lb = lookback(mark) if mark is not None else None
        cands = {lid for ts, lid in rows_sorted if ts <= x and (lb is None or ts > lb)}
        for lid in cands:
            if lid in fact:
                continue
            stamps = [s for s in by_line[lid] if s <= x and (lb is None or s > lb)]
            r = by_line[lid][max(stamps)]
            h = latest(hdr.get(r["CD_ORDER"], {}), x)
            pr = price.get(r["CD_PIZZA"], {})
            if h is None or not [s for s in pr if s <= x]:
                continue
            current = max((v for v in ver[r["CD_PIZZA"]] if v["OPENED_AT"] <= x), key=lambda v: v["OPENED_AT"])
            p = latest(pr, x)
            t = h["TT_CREATE_ORDER"]
            dk = None if t is None else int(_utc(t).strftime("%Y%m%d"))
            q = r["NR_QUANTITY"]
            fact[lid] = {
                "CD_ORDER": r["CD_ORDER"], "CD_ORDER_DETAILS": lid, "CD_PIZZA": current["CD_PIZZA"],
                "DK_CREATE_ORDER": dk, "TT_INGESTION": _utc(r["TT_INGESTION"]), "NR_QUANTITY": q,
                "FT_PRICE": p, "TT_VALUE": None if q is None or p is None else q * p,
            }
        if fact:
            mark = max(f["TT_INGESTION"] for f in fact.values())
    return fact


def _tokens(text):
    if text is None:
        return set()
    return {t.strip(" ") for t in text.split(",") if t.strip(" ") != ""}


def simulate_dim_ingredient(recipes):
    """Ingredient keys after one load per batch: new names numbered in code-point order."""
    by_batch = defaultdict(set)
    last = {}
    for r in recipes:
        at = _utc(r["TT_INGESTION"])
        for name in _tokens(r["DS_INGREDIENTS"]):
            by_batch[at].add(name)
            last[name] = max(last.get(name, at), at)
    keys, next_key = {}, 1
    for at in sorted(by_batch):
        for name in sorted(n for n in by_batch[at] if n not in keys):
            keys[name] = next_key
            next_key += 1
    return {n: (k, last[n]) for n, k in keys.items()}


def simulate_bridge(pizzas, recipes):
    """(ingredient, product code) pairs following each product's recipe by id."""
    first, latest = {}, {}
    for r in pizzas:
        at, code = _utc(r["TT_INGESTION"]), r["CD_PIZZA"]
        first[code] = min(first.get(code, at), at)
        if code not in latest or at >= latest[code][0]:
            latest[code] = (at, r["CD_PIZZA_TYPE"])
    rows = defaultdict(dict)
    for r in recipes:
        rows[r["CD_PIZZA_TYPE"]][_utc(r["TT_INGESTION"])] = r["DS_INGREDIENTS"]
    pairs = set()
    for code, (_, rtype) in latest.items():
        stamps = rows.get(rtype, {})
        before = [s for s in stamps if s <= first[code]]
        anchor = max(before) if before else None
        for s, text in stamps.items():
            if anchor is None or s >= anchor:
                pairs |= {(name, code) for name in _tokens(text)}
    return pairs
