"""Row-by-row Python versions of the feed jobs, used only to check the Spark jobs.

They read whole small tables into memory, which is fine for test-sized data
and is exactly what the Spark jobs avoid.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

METRICS = [("temperature_2m_max", "temperature_max_c"), ("temperature_2m_min", "temperature_min_c"),
           ("precipitation_sum", "precipitation_mm"), ("wind_speed_10m_max", "wind_speed_max_kmh"),
           ("sunshine_duration", "sunshine_hours")]
MEASURES = [out for _, out in METRICS]
NUMERIC_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
DATE_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def rows(folder: str, table: str) -> list[dict]:
    data = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    for r in data:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return data


def loads(body):
    if body is None:
        return False, None
    try:
        return True, json.loads(body)
    except ValueError:
        return False, None


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "infinity"
        return "number"
    if isinstance(v, str):
        return "numeric_text" if NUMERIC_TEXT.match(v) else "other_text"
    return "other"


def coerce(v):
    k = kind(v)
    if k in ("number", "infinity", "numeric_text"):
        return float(v)
    if k == "boolean":
        return 1.0 if v else 0.0
    return None


def to_date(v):
    if isinstance(v, str) and DATE_TEXT.match(v):
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d").date()
        except ValueError:
            return None
    return None


def daily_of(doc):
    if isinstance(doc, dict) and isinstance(doc.get("daily"), dict):
        return doc["daily"]
    return None


def unnest(doc):
    daily = daily_of(doc)
    if daily is None or not isinstance(daily.get("time"), list):
        return []
    out = []
    arrays = {k: (daily.get(k) if isinstance(daily.get(k), list) else []) for k, _ in METRICS}
    for i, t in enumerate(daily["time"]):
        row = {"position": i, "date": to_date(t)}
        for key, outname in METRICS:
            arr = arrays[key]
            v = coerce(arr[i]) if i < len(arr) else None
            if outname == "sunshine_hours" and v is not None and not math.isinf(v):
                v = round(v / 3600, 2)
            row[outname] = v
        out.append(row)
    return out


def distinct_by(data, key):
    seen = {}
    for r in data:
        seen.setdefault(r[key], r)
    return list(seen.values())


def success(r) -> bool:
    return r["http_status"] == 200 and loads(r["body"])[0]


def parsed_daily_rows(folder):
    out = []
    for r in distinct_by(rows(folder, "weather_feed"), "fetch_id"):
        if r["http_status"] != 200:
            continue
        ok, doc = loads(r["body"])
        if not ok:
            continue
        for d in unnest(doc):
            out.append({"fetch_id": r["fetch_id"], "run_id": r["run_id"],
                        "country_name": r["country_name"], "fetched_at": r["fetched_at"], **d})
    return out


def malformed_payloads(folder):
    out = []
    for r in distinct_by(rows(folder, "weather_feed"), "fetch_id"):
        if r["http_status"] != 200:
            continue
        ok, doc = loads(r["body"])
        daily = daily_of(doc)
        problem = None
        if not ok:
            problem = "unparsable"
        elif daily is None or not isinstance(daily.get("time"), list):
            problem = "no_daily_time"
        if problem:
            out.append({"fetch_id": r["fetch_id"], "run_id": r["run_id"],
                        "country_name": r["country_name"], "problem": problem})
    return out


def _series(folder):
    for r in distinct_by(rows(folder, "weather_feed"), "fetch_id"):
        if r["http_status"] != 200:
            continue
        ok, doc = loads(r["body"])
        daily = daily_of(doc)
        if ok and daily is not None and isinstance(daily.get("time"), list):
            yield r, daily


def ragged_series(folder):
    out = []
    for r, daily in _series(folder):
        n = len(daily["time"])
        for key, _ in METRICS:
            arr = daily.get(key)
            m = len(arr) if isinstance(arr, list) else 0
            if m != n:
                out.append({"fetch_id": r["fetch_id"], "variable": key, "time_length": n,
                            "array_length": m})
    return out


def window_completeness(folder):
    out = []
    for r, daily in _series(folder):
        start, end = to_date(r["start_date"]), to_date(r["end_date"])
        requested = (end - start).days + 1
        inside = {d for d in map(to_date, daily["time"]) if d is not None and start <= d <= end}
        returned = len(inside)
        extra = len(daily["time"]) - returned
        if returned < requested or extra > 0:
            out.append({"fetch_id": r["fetch_id"], "country_name": r["country_name"],
                        "requested_days": requested, "returned_days": returned,
                        "extra_entries": extra})
    return out


def measure_value_coercion(folder):
    out = []
    for r in distinct_by(rows(folder, "weather_feed"), "fetch_id"):
        if r["http_status"] != 200:
            continue
        ok, doc = loads(r["body"])
        daily = daily_of(doc)
        if not ok or daily is None:
            continue
        for key, _ in METRICS:
            arr = daily.get(key)
            if not isinstance(arr, list):
                continue
            for i, v in enumerate(arr):
                k = kind(v)
                if k != "number":
                    out.append({"fetch_id": r["fetch_id"], "variable": key, "position": i,
                                "kind": k, "value": coerce(v)})
    return out


def request_summaries(folder):
    by_req = defaultdict(list)
    for r in distinct_by(rows(folder, "weather_feed"), "fetch_id"):
        by_req[r["request_id"]].append(r)
    out = {}
    for req, attempts in by_req.items():
        ok = [a for a in attempts if success(a)]
        last = max(attempts, key=lambda a: (a["attempt"], a["fetch_id"]))
        out[req] = {
            "request_id": req, "run_id": attempts[0]["run_id"],
            "country_name": attempts[0]["country_name"], "attempts": len(attempts),
            "succeeded": bool(ok),
            "final_status": 200 if ok else last["http_status"],
            "backoff_seconds": sum(2 ** (a["attempt"] - 1) for a in attempts if not success(a)),
            "rate_limited": sum(1 for a in attempts if a["http_status"] == 429),
            "last_status": last["http_status"], "last_fetched_at": last["fetched_at"],
            "first_fetch_at": min(a["fetched_at"] for a in attempts),
            "last_fetch_at": max(a["fetched_at"] for a in attempts)}
    return out


def fetch_failure_rate_by_run(folder):
    per_run = defaultdict(lambda: [0, 0, 0, 0])
    for s in request_summaries(folder).values():
        p = per_run[s["run_id"]]
        p[0] += 1
        p[1] += s["attempts"]
        p[2] += s["rate_limited"]
        p[3] += 0 if s["succeeded"] else 1
    return [{"run_id": k, "requests": v[0], "attempts": v[1], "rate_limited": v[2],
             "failed_requests": v[3], "failure_rate": v[3] / v[0]} for k, v in per_run.items()]


def _record_fields(rec):
    name = rec.get("name") if isinstance(rec, dict) else None
    common = name.get("common") if isinstance(name, dict) else None
    country = "Unknown" if common is None else str(common)
    return country


def _is_num(v):
    return (isinstance(v, (int, float)) and not isinstance(v, bool)) or (
        isinstance(v, str) and bool(NUMERIC_TEXT.match(v)))


def classify_record(rec):
    """(reason or None, typed fields)"""
    country = _record_fields(rec)
    cap = rec.get("capital") if isinstance(rec, dict) else None
    if not isinstance(cap, list) or not cap or not isinstance(cap[0], str):
        return "no_capital", country, None
    info = rec.get("capitalInfo")
    latlng = info.get("latlng") if isinstance(info, dict) else None
    if not isinstance(latlng, list) or len(latlng) < 2:
        return "no_coordinates", country, None
    pop, area = rec.get("population"), rec.get("area")
    if (not _is_num(latlng[0]) or not _is_num(latlng[1])
            or (pop is not None and not _is_num(pop)) or (area is not None and not _is_num(area))):
        return "malformed", country, None
    population = 0 if pop is None else int(Decimal(str(pop)))
    return None, country, {"country_name": country, "capital_city": cap[0],
                           "latitude": float(latlng[0]), "longitude": float(latlng[1]),
                           "population": population,
                           "area_km2": 0.0 if area is None else float(area)}


def country_records(folder):
    out = []
    for page in distinct_by(rows(folder, "country_feed"), "response_id"):
        if page["http_status"] != 200:
            continue
        ok, doc = loads(page["body"])
        if not ok or not isinstance(doc, list):
            continue
        for i, rec in enumerate(doc):
            reason, country, typed = classify_record(rec)
            out.append({"response_id": page["response_id"], "run_id": page["run_id"],
                        "page": page["page"], "fetched_at": page["fetched_at"], "position": i,
                        "reject_reason": reason, "country_name": country, "typed": typed})
    return out


def flatten_countries(folder):
    return [{"response_id": r["response_id"], "position": r["position"],
             "fetched_at": r["fetched_at"], **r["typed"]}
            for r in country_records(folder) if r["reject_reason"] is None]


def country_rejects(folder):
    return [{"response_id": r["response_id"], "position": r["position"],
             "country_name": r["country_name"], "reject_reason": r["reject_reason"]}
            for r in country_records(folder) if r["reject_reason"] is not None]


def country_load_job(folder):
    table = {r["country_name"]: dict(r) for r in rows(folder, "countries")}
    recs = sorted(flatten_countries(folder),
                  key=lambda r: (r["fetched_at"], r["response_id"], r["position"]))
    for r in recs:
        table[r["country_name"]] = {k: r[k] for k in ["country_name", "capital_city", "latitude",
                                                      "longitude", "population", "area_km2"]}
    return list(table.values())


def weather_load_job(folder, since=None):
    daily = {(r["country_name"], r["date"]): dict(r) for r in rows(folder, "daily_weather")}
    known = {r["country_name"] for r in rows(folder, "countries")}
    runs = sorted(rows(folder, "run_log"), key=lambda r: (r["started_at"], r["run_id"]))
    if since is not None:
        runs = [r for r in runs if r["started_at"] >= since]
    parsed = defaultdict(list)
    for p in parsed_daily_rows(folder):
        parsed[p["run_id"]].append(p)
    for run in runs:
        batch = parsed.get(run["run_id"], [])
        if any(p["date"] is None or p["country_name"] not in known for p in batch):
            continue
        for p in sorted(batch, key=lambda p: (p["fetched_at"], p["fetch_id"], p["position"])):
            daily[(p["country_name"], p["date"])] = {
                "country_name": p["country_name"], "date": p["date"],
                **{m: p[m] for m in MEASURES}}
    return list(daily.values())


def raw_weather_upsert(folder):
    table = {r["country_name"]: dict(r) for r in rows(folder, "raw_weather")}
    best = {}
    for r in distinct_by(rows(folder, "weather_feed"), "fetch_id"):
        if success(r):
            k = (r["fetched_at"], r["fetch_id"])
            if r["country_name"] not in best or k > best[r["country_name"]][0]:
                best[r["country_name"]] = (k, r["body"])
    for name, (_, body) in best.items():
        table[name] = {"country_name": name, "payload": body}
    return list(table.values())


def rebuild_daily_from_raw(folder):
    out = {}
    for r in rows(folder, "raw_weather"):
        ok, doc = loads(r["payload"])
        if not ok:
            continue
        for d in unnest(doc):
            if d["date"] is not None:
                out[(r["country_name"], d["date"])] = {"country_name": r["country_name"],
                                                        "date": d["date"],
                                                        **{m: d[m] for m in MEASURES}}
    return list(out.values())


def round2(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def exact_stat(values, kind_):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    if any(math.isinf(v) for v in vals):
        agg = {"avg": sum(vals) / len(vals), "sum": sum(vals), "min": min(vals), "max": max(vals)}
        return round(agg[kind_], 2)
    dec = [Decimal(repr(v)) for v in vals]
    if kind_ == "avg":
        return round2(sum(dec) / len(dec))
    if kind_ == "sum":
        return round2(sum(dec))
    return round2(min(dec) if kind_ == "min" else max(dec))


def _column(rs, m):
    return [r[m] for r in rs]


def period_summary(daily_rows, country_rows):
    dims = {c["country_name"]: c for c in country_rows}
    groups = defaultdict(list)
    for r in daily_rows:
        groups[r["country_name"]].append(r)
    out = []
    for name, rs in groups.items():
        if name not in dims:
            continue
        both = [r for r in rs if r["temperature_max_c"] is not None and r["temperature_min_c"] is not None]
        mid = None
        if both and any(math.isinf(r["temperature_max_c"] + r["temperature_min_c"]) for r in both):
            mid = round(sum((r["temperature_max_c"] + r["temperature_min_c"]) / 2 for r in both)
                        / len(both), 2)
        elif both:
            s = sum(Decimal(repr(r["temperature_max_c"])) + Decimal(repr(r["temperature_min_c"]))
                    for r in both)
            mid = round2(s / (2 * len(both)))
        out.append({
            "country_name": name, "capital_city": dims[name]["capital_city"],
            "population": dims[name]["population"], "area_km2": dims[name]["area_km2"],
            "days_observed": len(rs), "period_start": min(r["date"] for r in rs),
            "period_end": max(r["date"] for r in rs), "avg_temperature_c": mid,
            "min_temperature_c": exact_stat(_column(rs, "temperature_min_c"), "min"),
            "max_temperature_c": exact_stat(_column(rs, "temperature_max_c"), "max"),
            "total_precipitation_mm": exact_stat(_column(rs, "precipitation_mm"), "sum"),
            "avg_daily_precipitation_mm": exact_stat(_column(rs, "precipitation_mm"), "avg"),
            "peak_wind_speed_kmh": exact_stat(_column(rs, "wind_speed_max_kmh"), "max"),
            "avg_wind_speed_kmh": exact_stat(_column(rs, "wind_speed_max_kmh"), "avg"),
            "total_sunshine_hours": exact_stat(_column(rs, "sunshine_hours"), "sum"),
            "avg_daily_sunshine_hours": exact_stat(_column(rs, "sunshine_hours"), "avg")})
    return out


def constraint_violations(folder):
    known = {r["country_name"] for r in rows(folder, "countries")}
    out = []
    for p in parsed_daily_rows(folder):
        v = "null_date" if p["date"] is None else (
            "unknown_country" if p["country_name"] not in known else None)
        if v:
            out.append({"fetch_id": p["fetch_id"], "position": p["position"], "run_id": p["run_id"],
                        "country_name": p["country_name"], "violation": v})
    return out


ATTRS = ["capital_city", "latitude", "longitude", "population", "area_km2"]


def country_change_history(folder):
    by_name = defaultdict(list)
    for r in flatten_countries(folder):
        by_name[r["country_name"]].append(r)
    out = []
    for name, rs in by_name.items():
        rs.sort(key=lambda r: (r["fetched_at"], r["response_id"], r["position"]))
        versions = []
        for r in rs:
            if not versions or tuple(r[a] for a in ATTRS) != tuple(versions[-1][a] for a in ATTRS):
                versions.append({"country_name": name, **{a: r[a] for a in ATTRS},
                                 "valid_from": r["fetched_at"]})
        for i, v in enumerate(versions):
            v["version"] = i + 1
            v["valid_to"] = versions[i + 1]["valid_from"] if i + 1 < len(versions) else None
            out.append(v)
    return out


def reject_counts_by_run(folder):
    counts = defaultdict(int)
    for r in country_records(folder):
        if r["reject_reason"]:
            counts[(r["run_id"], r["reject_reason"])] += 1
    return [{"run_id": k[0], "reject_reason": k[1], "records": v} for k, v in counts.items()]


def raw_country_snapshot(folder):
    usable = []
    for page in distinct_by(rows(folder, "country_feed"), "response_id"):
        ok, doc = loads(page["body"]) if page["http_status"] == 200 else (False, None)
        if ok and isinstance(doc, list):
            usable.append(page)
    newest = max(usable, key=lambda p: (p["fetched_at"], p["response_id"]))
    return [{"run_id": p["run_id"], "response_id": p["response_id"], "page": p["page"],
             "payload": p["body"]} for p in usable if p["run_id"] == newest["run_id"]]


def raw_clean_reconciliation(folder):
    rebuilt = {(r["country_name"], r["date"]): r for r in rebuild_daily_from_raw(folder)}
    names = {r["country_name"] for r in rows(folder, "raw_weather")}
    stored = {(r["country_name"], r["date"]): r for r in rows(folder, "daily_weather")
              if r["country_name"] in names}
    out = []
    for key in set(rebuilt) | set(stored):
        if key not in stored:
            issue = "missing_in_clean"
        elif key not in rebuilt:
            issue = "missing_in_raw"
        elif any(rebuilt[key][m] != stored[key][m] for m in MEASURES):
            issue = "values_differ"
        else:
            continue
        out.append({"country_name": key[0], "date": key[1], "issue": issue})
    return out


def resume_stopped_runs(folder):
    feed = distinct_by(rows(folder, "weather_feed"), "fetch_id")
    ok = defaultdict(bool)
    seen = set()
    for r in feed:
        seen.add((r["run_id"], r["country_name"]))
        ok[(r["run_id"], r["country_name"])] |= success(r)
    out = []
    for run in rows(folder, "run_log"):
        if run["restart_of"] is None:
            continue
        stopped, restart = run["restart_of"], run["run_id"]
        names = {n for (rid, n) in seen if rid in (stopped, restart)}
        for n in names:
            before, after = ok[(stopped, n)], ok[(restart, n)]
            out.append({"run_id": stopped, "restart_run_id": restart, "country_name": n,
                        "fetched_before_stop": before, "fetched_on_restart": after,
                        "refetched": before and after})
    return out


def revision_history(folder):
    groups = defaultdict(list)
    for p in parsed_daily_rows(folder):
        if p["date"] is not None:
            groups[(p["country_name"], p["date"])].append(p)
    out = []
    for (name, day), ps in groups.items():
        versions = {tuple("NaN" if isinstance(p[m], float) and math.isnan(p[m]) else p[m]
                          for m in MEASURES) for p in ps}
        if len(versions) <= 1:
            continue
        tmax = [p["temperature_max_c"] for p in ps if p["temperature_max_c"] is not None]
        out.append({"country_name": name, "date": day, "versions": len(versions),
                    "fetches": len({p["fetch_id"] for p in ps}),
                    "first_fetched_at": min(p["fetched_at"] for p in ps),
                    "last_fetched_at": max(p["fetched_at"] for p in ps),
                    "max_change_max_c": (max(tmax) - min(tmax)) if tmax else None})
    return out


def run_summary(folder):
    summaries = request_summaries(folder)
    refused = {v["run_id"] for v in constraint_violations(folder)}
    per_run = defaultdict(list)
    for s in summaries.values():
        per_run[s["run_id"]].append(s)
    out = []
    for run in rows(folder, "run_log"):
        ss = per_run.get(run["run_id"], [])
        ok = sum(1 for s in ss if s["succeeded"])
        out.append({"run_id": run["run_id"], "status": run["status"], "requests": len(ss),
                    "succeeded_requests": ok, "failed_requests": len(ss) - ok,
                    "attempts": sum(s["attempts"] for s in ss),
                    "first_fetch_at": min((s["first_fetch_at"] for s in ss), default=None),
                    "last_fetch_at": max((s["last_fetch_at"] for s in ss), default=None),
                    "refused": run["run_id"] in refused})
    return out


def stale_locations(folder, as_of):
    last = {}
    for r in rows(folder, "weather_feed"):
        if r["fetched_at"] < as_of and success(r):
            last[r["country_name"]] = max(last.get(r["country_name"], r["fetched_at"]), r["fetched_at"])
    out = []
    for c in rows(folder, "countries"):
        ts = last.get(c["country_name"])
        if ts is None or ts < as_of - dt.timedelta(days=30):
            out.append({"country_name": c["country_name"], "last_success_at": ts,
                        "days_since": None if ts is None else (as_of - ts).days})
    return out


def run_duration_summary(folder):
    per_run = defaultdict(list)
    for s in request_summaries(folder).values():
        per_run[s["run_id"]].append(s)
    out = []
    for run in rows(folder, "run_log"):
        ss = per_run.get(run["run_id"], [])
        secs = None if run["finished_at"] is None else \
            (run["finished_at"] - run["started_at"]).total_seconds()
        attempts = sum(s["attempts"] for s in ss)
        backoff = sum(s["backoff_seconds"] for s in ss)
        out.append({"run_id": run["run_id"], "status": run["status"],
                    "duration_minutes": None if secs is None else secs / 60,
                    "requests": len(ss), "attempts": attempts, "backoff_seconds": backoff,
                    "attempts_per_minute": None if not secs else attempts / (secs / 60),
                    "backoff_share": None if not secs else backoff / secs})
    return out


def country_attribute_drift(folder):
    by_name = defaultdict(list)
    for v in country_change_history(folder):
        by_name[v["country_name"]].append(v)
    out = []
    for name, vs in by_name.items():
        vs.sort(key=lambda v: v["version"])
        out.append({"country_name": name, "versions": len(vs),
                    "first_population": vs[0]["population"], "latest_population": vs[-1]["population"],
                    "population_change": vs[-1]["population"] - vs[0]["population"],
                    "first_capital": vs[0]["capital_city"], "latest_capital": vs[-1]["capital_city"]})
    return out
