"""Brute-force implementations in plain Python, used as test oracles.

They read the Parquet tables with pyarrow and follow the documented rules
row by row, with no Spark involved.
"""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

INT_TEXT = re.compile(r"-?[0-9]+")
NUM_TEXT = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
I64 = 2**63


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def loads(text):
    if text is None:
        return None, False
    try:
        return json.loads(text), True
    except (ValueError, RecursionError):
        return None, False


def to_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -I64 <= v < I64 else None
    if isinstance(v, str) and INT_TEXT.fullmatch(v):
        n = int(v)
        return n if -I64 <= n < I64 else None
    return None


def to_float(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        f = float(v)
        return f
    if isinstance(v, str) and NUM_TEXT.fullmatch(v):
        return float(v)
    return None


def to_str(v):
    return v if isinstance(v, str) else None


def to_bool(v):
    return v if isinstance(v, bool) else None


def to_json(v):
    return None if v is None else json.dumps(v)


def to_int_array(v):
    return [to_int(e) for e in v] if isinstance(v, list) else None


def epoch_text(v):
    import datetime as dt

    n = to_int(v)
    if n is None:
        return None
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=n)).strftime("%Y-%m-%d %H:%M:%S")


CONVERT = {"bigint": to_int, "double": to_float, "string": to_str, "boolean": to_bool, "json": to_json,
           "bigint_array": to_int_array, "epoch": epoch_text}


def _null_first(v):
    return (0,) if v is None else (1, v)


def keyless(data_dir: str, source: str, fields: list[tuple[str, str, str]], key: list[str]) -> int:
    """Number of object records of ``source`` whose key converts to NULL."""
    by_target = {t: (s, k) for t, s, k in fields}
    n = 0
    for p in rows(data_dir, "stored_packages"):
        if p["table_name"] != source:
            continue
        arr, ok = loads(p["package"])
        if ok and isinstance(arr, list):
            n += sum(1 for r in arr if isinstance(r, dict)
                     and any(CONVERT[by_target[k][1]](r.get(by_target[k][0])) is None for k in key))
    return n


def load(data_dir: str, source: str, fields: list[tuple[str, str, str]], key: list[str]) -> dict[tuple, dict]:
    """Last record per key in load order; fields are (target, source_field, kind)."""
    recs = []
    for p in rows(data_dir, "stored_packages"):
        if p["table_name"] != source:
            continue
        arr, ok = loads(p["package"])
        if not ok or not isinstance(arr, list):
            continue
        order = (_null_first(p["load_date"]), _null_first(p["job_id"]), p["package_number"], p["uid"])
        for pos, r in enumerate(arr):
            if isinstance(r, dict):
                recs.append((order + (pos,), r))
    recs.sort(key=lambda x: x[0])
    out: dict[tuple, dict] = {}
    for _, r in recs:
        row = {t: CONVERT[k](r.get(s)) for t, s, k in fields}
        kv = tuple(row[k] for k in key)
        if any(v is None for v in kv):
            continue
        out[kv] = row
    return out


def approx_equal(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _strict_json(text):
    """Parse JSON text as Spark does: NaN and Infinity are not JSON."""
    def refuse(name):
        raise ValueError(name)

    if text is None:
        return None, False
    try:
        return json.loads(text, parse_constant=refuse), True
    except (ValueError, RecursionError):
        return None, False


def packages(data_dir: str, size: int, arrived=lambda response: True) -> dict[tuple, dict]:
    """Packages of the fetched responses that ``arrived``, keyed by (job_uid, table_name, package_number); uid left out."""
    fanout = {s["table_name"] for s in rows(data_dir, "api_sources") if "<id>" in s["url"]}
    ids: dict[str, int] = {}
    for j in rows(data_dir, "etl_jobs"):
        if j["uid"] is not None:
            k = j["uid"].strip(" ").lower()
            ids[k] = min(ids.get(k, j["id"]), j["id"])
    winners: dict[tuple, dict] = {}
    for r in rows(data_dir, "api_responses"):
        if not r["ok"] or not arrived(r):
            continue
        key = (r["job_uid"].strip(" ").lower(), r["table_name"], r["url"])
        rank = (r["end_time"], (0,) if r["body"] is None else (1, r["body"].encode()))
        if key not in winners or rank > winners[key]["_rank"]:
            winners[key] = dict(r, _rank=rank)
    batches: dict[tuple, list] = {}
    for (job, table, url), w in winners.items():
        value, ok = _strict_json(w["body"])
        recs = value if ok and isinstance(value, list) else [value] if ok and isinstance(value, dict) else []
        for pos, rec in enumerate(recs):
            order = (_null_first(w["parent_id"]), url, pos)
            if table in fanout and isinstance(rec, dict):
                rec = dict(rec)
                rec["<id>"] = w["parent_id"]
            batches.setdefault((job, table), []).append((order, rec))
    out: dict[tuple, dict] = {}
    for (job, table), recs in batches.items():
        recs.sort(key=lambda x: x[0])
        total = -(-len(recs) // size)
        for p in range(total):
            chunk = [rec for _, rec in recs[p * size:(p + 1) * size]]
            out[(job, table, p)] = {"job_id": ids.get(job), "packages_total": total, "n_records": len(chunk),
                                    "package": chunk}
    return out
