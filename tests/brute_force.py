"""Plain-Python decoders used only to check the Spark jobs on small tables.

They loop over payloads one at a time with the ``json`` module, the obvious
way, so that a bug shared with the Spark expressions is unlikely.
"""

from __future__ import annotations

import json
import math
import re

NORDIC = {"SE", "NO", "DK", "FI"}


def parses(body):
    try:
        json.loads(body)
        return True
    except Exception:
        return False


def _root(doc):
    if isinstance(doc, dict) and isinstance(doc.get("dataset"), dict):
        return doc["dataset"]
    return doc


def cube(doc):
    """(ids, sizes, codes, value) or None when the shape is unusable."""
    if not isinstance(doc, dict):
        return None
    root = _root(doc)
    dims = root.get("dimension")
    if not isinstance(dims, dict):
        return None
    ids = root.get("id", dims.get("id"))
    sizes = root.get("size", dims.get("size"))
    value = root.get("value")
    if not isinstance(ids, list) or not isinstance(sizes, list) or len(ids) != len(sizes) or not ids:
        return None
    if len(set(ids)) != len(ids) or not isinstance(value, (list, dict)):
        return None
    codes = []
    for d, n in zip(ids, sizes):
        index = (dims.get(d) or {}).get("category", {}).get("index")
        if isinstance(index, dict):
            order = sorted(index.items(), key=lambda kv: kv[1])
            if [v for _, v in order] != list(range(len(order))):
                return None
            c = [k for k, _ in order]
        elif isinstance(index, list):
            c = index
        else:
            return None
        if len(c) != n:
            return None
        codes.append(c)
    return ids, sizes, codes, value


def cells(ids, sizes, codes, value):
    total = math.prod(sizes)
    items = enumerate(value) if isinstance(value, list) else ((int(k), v) for k, v in value.items())
    for addr, v in items:
        if v is None or addr < 0 or addr >= total:
            continue
        pos, rest = [], addr
        for n in reversed(sizes):
            pos.append(rest % n)
            rest //= n
        pos.reverse()
        yield dict(zip(ids, (codes[k][p] for k, p in enumerate(pos)))), pos, float(v)


def usable(row):
    return row["status"] == 200 and parses(row["body"])


def buying_online(rows, ts):
    chosen = [r for r in rows if r["provider"] == "eurostat" and r["dataset"] in ("isoc_ec_ibuy", "isoc_ec_ib20")]
    ok = {}
    for r in chosen:
        good = usable(r) and cube(json.loads(r["body"])) is not None
        ok[r["batch_id"]] = ok.get(r["batch_id"], True) and good
    out = []
    for r in chosen:
        if not ok[r["batch_id"]]:
            continue
        for co, _, v in cells(*cube(json.loads(r["body"]))):
            if co["geo"] in NORDIC and co["indic_is"] == "I_BLT12" and co["ind_type"] == "IND_TOTAL" and co["unit"] == "PC_IND":
                out.append((r["payload_id"], r["batch_id"], r["dataset"], co["geo"], int(co["time"]),
                            co["indic_is"], co["ind_type"], co["unit"], v, ts))
    return out


def _cube_rows(rows, provider, datasets):
    for r in rows:
        if r["provider"] == provider and (datasets is None or r["dataset"] in datasets) and usable(r):
            c = cube(json.loads(r["body"]))
            if c is not None:
                yield r, c


def confidence(rows, ts):
    out = []
    for r, c in _cube_rows(rows, "eurostat", {"ei_bsco_m"}):
        for co, _, v in cells(*c):
            if co["geo"] in NORDIC and co["indic"] == "BS-CSMCI" and co["s_adj"] == "SA":
                out.append((r["payload_id"], r["batch_id"], co["geo"], co["time"], co["indic"], v, ts))
    return out


def retail_se(rows, ts):
    out = []
    for r, c in _cube_rows(rows, "eurostat", {"sts_trtu_m"}):
        for co, pos, v in cells(*c):
            if all(d == "time" or p == 0 for d, p in zip(c[0], pos)):
                out.append((r["payload_id"], r["batch_id"], "SE", co["time"].replace("M", "-"), v, "SCB", ts))
    return out


def _series(rows, provider, dataset, country, source, ts):
    out = []
    for r in rows:
        if r["provider"] != provider or r["dataset"] != dataset or not usable(r):
            continue
        root = _root(json.loads(r["body"]))
        if not isinstance(root, dict):
            continue
        tid = (root.get("dimension") or {}).get("Tid")
        values = root.get("value")
        if not isinstance(tid, dict) or not isinstance(values, list):
            continue
        index = tid.get("category", {}).get("index")
        if isinstance(index, dict):
            codes = [k for k, _ in sorted(index.items(), key=lambda kv: kv[1])]
        elif isinstance(index, list):
            codes = index
        else:
            continue
        for code, v in zip(codes, values):
            if v is not None:
                out.append((r["payload_id"], r["batch_id"], country, code, float(v), source, ts))
    return out


def retail_no(rows, ts):
    return _series(rows, "ssb", "07129", "NO", "SSB", ts)


def retail_dk(rows, ts):
    return _series(rows, "dst", "DETA212A", "DK", "DST", ts)


def retail_fi(rows, ts):
    out = []
    batches = {}
    for r in rows:
        if r["provider"] == "statfin" and r["dataset"] == "vkm":
            batches.setdefault(r["batch_id"], []).append(r)
    for b, items in batches.items():
        lists = sorted((r for r in items if r["request"] == "list" and usable(r)), key=lambda r: r["payload_id"])
        lists = [r for r in lists if isinstance(json.loads(r["body"]), list) and json.loads(r["body"])]
        if not lists:
            continue
        t = json.loads(lists[0]["body"])[0]["id"]
        metas = sorted((r for r in items if r["request"] == f"meta:{t}" and usable(r)), key=lambda r: r["payload_id"])
        metas = [r for r in metas if isinstance(json.loads(r["body"]), dict) and isinstance(json.loads(r["body"]).get("variables"), list)]
        if not metas:
            continue
        variables = {v["code"]: v["values"] for v in json.loads(metas[0]["body"])["variables"]}
        industry = "G47" if "G47" in variables.get("Toimiala", []) else variables["Toimiala"][0]
        variable, info = variables["Muuttuja"][0], variables["Tiedot"][0]
        for r in items:
            if r["request"] != f"data:{t}" or not usable(r):
                continue
            c = cube(json.loads(r["body"]))
            if c is None:
                continue
            for co, _, v in cells(*c):
                if co["Toimiala"] == industry and co["Muuttuja"] == variable and co["Tiedot"] == info:
                    out.append((r["payload_id"], b, "FI", co["Kuukausi"], v, "StatFin", ts))
    return out


FHM = {"product": ("Användning av tobaks- och nikotinprodukter", {"09": "snus", "22": "nicotine_pouch"}),
       "age": ("Ålder", {"31": "16-29", "32": "30-44", "33": "45-64", "34": "65-84"}),
       "sex": ("Kön", {"01": "female", "02": "male"})}


def demographics_se(rows, ts):
    out = []
    for r, c in _cube_rows(rows, "fhm", None):
        ids, sizes, codes, value = c
        need = {"Användning av tobaks- och nikotinprodukter", "Andel och konfidensintervall", "Ålder", "Kön", "År"}
        if not need <= set(ids) or not isinstance(value, list) or len(value) != math.prod(sizes):
            continue
        decoded = list(cells(*c))
        if any(co[dim] not in allowed for co, _, _ in decoded for dim, allowed in FHM.values()):
            continue
        for co, _, v in decoded:
            if co["Andel och konfidensintervall"] != "01":
                continue
            out.append((r["payload_id"], r["batch_id"], "SE", int(co["År"]), FHM["age"][1][co["Ålder"]],
                        FHM["sex"][1][co["Kön"]], FHM["product"][1][co["Användning av tobaks- och nikotinprodukter"]],
                        v, "FHM", ts))
    return out


def demographics_no(rows, ts):
    out = []
    for r, c in _cube_rows(rows, "ssb", {"07692"}):
        ids, sizes, codes, value = c
        if not {"Kjonn", "Alder", "ContentsCode", "Tid"} <= set(ids) or not isinstance(value, list) or len(value) < math.prod(sizes):
            continue
        for co, _, v in cells(*c):
            out.append((r["payload_id"], r["batch_id"], "NO", int(co["Tid"]), co["Alder"],
                        "male" if co["Kjonn"] == "1" else "female", "snus", v, "SSB", ts))
    return out


def oecd(rows, ts):
    out = []
    for r in rows:
        if r["provider"] != "oecd" or r["dataset"] != "MEI" or not usable(r):
            continue
        data = json.loads(r["body"]).get("data") or {}
        structures, sets = data.get("structures"), data.get("dataSets")
        if not structures or not sets:
            continue
        series_dims = structures[0]["dimensions"]["series"]
        periods = [v["id"] for v in structures[0]["dimensions"]["observation"][0]["values"]]
        for key, series in (sets[0].get("series") or {}).items():
            pos = [int(p) for p in key.split(":")]
            ids = [series_dims[k]["values"][p]["id"] if p < len(series_dims[k]["values"]) else None
                   for k, p in enumerate(pos) if k < len(series_dims)]
            if ids[:2] != ["NOR", "CSCICP03"]:
                continue
            for okey, obs in (series.get("observations") or {}).items():
                i = int(okey)
                if i >= len(periods) or not obs or obs[0] is None:
                    continue
                if "2014-01" <= periods[i] <= "2025-12":
                    out.append((r["payload_id"], r["batch_id"], "NO", periods[i], float(obs[0]), ts))
    return out


def _geo(request):
    m = re.search(r"(?:^|&)geo=([^&]*)", request)
    return m.group(1) if m and m.group(1) else None


def search_weekly(rows, ts):
    import datetime as dt
    out = []
    for r in rows:
        if r["provider"] != "trends" or r["dataset"] != "interest_over_time" or not usable(r):
            continue
        doc = json.loads(r["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("columns"), list) or not isinstance(doc.get("data"), list):
            continue
        cols = doc["columns"]
        if not cols or cols[0] != "date":
            continue
        for row in doc["data"]:
            for j in range(1, len(cols)):
                if cols[j] == "isPartial":
                    continue
                cell = row[j] if j < len(row) else None
                day = dt.datetime.fromisoformat(row[0])
                out.append((r["payload_id"], r["batch_id"], day, cols[j],
                            None if cell is None else int(cell), _geo(r["request"]), ts))
    return out


def search_regional(rows, ts):
    out = []
    for r in rows:
        if r["provider"] != "trends" or r["dataset"] != "interest_by_region" or not usable(r):
            continue
        doc = json.loads(r["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("columns"), list) or len(doc["columns"]) != 2 \
                or not isinstance(doc.get("data"), list):
            continue
        for row in doc["data"]:
            out.append((r["payload_id"], r["batch_id"], row[0], None if row[1] is None else int(row[1]),
                        _geo(r["request"]), doc["columns"][1], ts))
    return out


MEASURES = ("temperature_2m_mean", "temperature_2m_max", "temperature_2m_min", "precipitation_sum",
            "snowfall_sum", "wind_speed_10m_max")


def weather(rows, ts):
    out = []
    for r in rows:
        if not usable(r):
            continue
        daily = json.loads(r["body"]).get("daily")
        if not isinstance(daily, dict) or not isinstance(daily.get("time"), list):
            continue
        n = len(daily["time"])
        if any(isinstance(v, list) and len(v) != n for v in daily.values()):
            continue
        for i, day in enumerate(daily["time"]):
            vals = [None if daily.get(m) is None or daily[m][i] is None else float(daily[m][i]) for m in MEASURES]
            code = daily.get("weathercode")
            code = None if code is None or code[i] is None else int(code[i])
            out.append((r["payload_id"], day, *vals, code, r["city"], r["country_code"], ts))
    return out


def _reason(row, shape_ok, unknown=lambda doc: False):
    if row["status"] != 200:
        return "http_status"
    if not parses(row["body"]):
        return "malformed_json"
    doc = json.loads(row["body"])
    if not shape_ok(doc):
        return "bad_shape"
    if unknown(doc):
        return "unknown_code"
    return None


def _series_ok(doc):
    root = _root(doc) if isinstance(doc, dict) else None
    return isinstance(root, dict) and isinstance((root.get("dimension") or {}).get("Tid"), dict) \
        and isinstance(root.get("value"), list)


def _fhm_ok(doc):
    c = cube(doc)
    need = {"Användning av tobaks- och nikotinprodukter", "Andel och konfidensintervall", "Ålder", "Kön", "År"}
    return c is not None and need <= set(c[0]) and isinstance(c[3], list) and len(c[3]) == math.prod(c[1])


def _fhm_unknown(doc):
    return any(co[dim] not in allowed for co, _, _ in cells(*cube(doc)) for dim, allowed in FHM.values())


def _no_survey_ok(doc):
    c = cube(doc)
    return c is not None and {"Kjonn", "Alder", "ContentsCode", "Tid"} <= set(c[0]) \
        and isinstance(c[3], list) and len(c[3]) >= math.prod(c[1])


def _frame_ok(first=None, width=None):
    def ok(doc):
        if not isinstance(doc, dict) or not isinstance(doc.get("columns"), list) or not isinstance(doc.get("data"), list):
            return False
        if first is not None and (not doc["columns"] or doc["columns"][0] != first):
            return False
        return width is None or len(doc["columns"]) == width
    return ok


def _sdmx_ok(doc):
    data = doc.get("data") if isinstance(doc, dict) else None
    return isinstance(data, dict) and bool(data.get("structures")) and bool(data.get("dataSets")) \
        and isinstance(data["structures"], list) and isinstance(data["dataSets"], list)


def _weather_ok(doc):
    daily = doc.get("daily") if isinstance(doc, dict) else None
    if not isinstance(daily, dict) or not isinstance(daily.get("time"), list):
        return False
    return all(not isinstance(v, list) or len(v) == len(daily["time"]) for v in daily.values())


def quarantine(stat_rows, weather_rows):
    """(payload_id, table_name, provider, dataset, reason) of every rejected payload."""
    rules = {
        ("eurostat", "isoc_ec_ibuy"): lambda d: cube(d) is not None,
        ("eurostat", "isoc_ec_ib20"): lambda d: cube(d) is not None,
        ("eurostat", "ei_bsco_m"): lambda d: cube(d) is not None,
        ("eurostat", "sts_trtu_m"): lambda d: cube(d) is not None,
        ("ssb", "07129"): _series_ok,
        ("dst", "DETA212A"): _series_ok,
        ("ssb", "07692"): _no_survey_ok,
        ("oecd", "MEI"): _sdmx_ok,
        ("trends", "interest_over_time"): _frame_ok(first="date"),
        ("trends", "interest_by_region"): _frame_ok(width=2),
    }
    out = []
    empty_list_runs = set()
    for r in stat_rows:
        if r["provider"] == "statfin" and r["request"] == "list" and r["status"] == 200 and parses(r["body"]):
            doc = json.loads(r["body"])
            if isinstance(doc, list) and not doc:
                empty_list_runs.add(r["batch_id"])
    for r in stat_rows:
        key = (r["provider"], r["dataset"])
        if r["provider"] == "fhm":
            reason = _reason(r, _fhm_ok, _fhm_unknown)
        elif r["provider"] == "statfin" and r["dataset"] == "vkm":
            kind = r["request"].split(":")[0]
            if kind == "list":
                reason = _reason(r, lambda d: isinstance(d, list) and len(d) > 0)
            elif r["batch_id"] in empty_list_runs:
                reason = None
            elif kind == "meta":
                reason = _reason(r, lambda d: isinstance(d, dict) and isinstance(d.get("variables"), list))
            else:
                reason = _reason(r, lambda d: cube(d) is not None)
        elif key in rules:
            reason = _reason(r, rules[key])
        else:
            reason = None
        if reason:
            out.append((r["payload_id"], "stat_payloads", r["provider"], r["dataset"], reason))
    for r in weather_rows:
        reason = _reason(r, _weather_ok)
        if reason:
            out.append((r["payload_id"], "weather_payloads", "weather", None, reason))
    return out
