"""Plain-Python versions of the log rules, used as an independent check of the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json

COMMON = ["mid", "uid", "vc", "vn", "l", "sr", "os", "ar", "md", "ba", "sv", "g", "hw", "t", "nw", "ln", "la"]


def split_keep_inner(text: str, sep: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def brace_ok(text: str) -> bool:
    core = text.strip("".join(chr(c) for c in range(0x21)))
    return len(core) >= 2 and core.startswith("{") and core.endswith("}")


def shape_ok(line: str) -> bool:
    if "start" in line:
        return brace_ok(line)
    parts = split_keep_inner(line, "|")
    return (len(parts) == 2 and len(parts[0]) == 13 and all("0" <= c <= "9" for c in parts[0])
            and brace_ok(parts[1]))


def json_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def flatten(line_id: int, line: str) -> list[dict]:
    if line is None or not shape_ok(line) or "start" in line:
        return []
    parts = split_keep_inner(line, "|")
    server_time = int(parts[0])
    try:
        body = json.loads(parts[1])
    except ValueError:
        return []
    if not isinstance(body, dict) or not isinstance(body.get("cm"), dict):
        return []
    cm = body["cm"]
    et = body.get("et")
    out = []
    if not isinstance(et, list):
        return out
    for pos, e in enumerate(et):
        if not isinstance(e, dict) or e.get("en") is None:
            continue
        ett = json_text(e.get("ett"))
        out.append({
            "line_id": line_id, "pos": pos, "server_time": server_time,
            "dt": dt.datetime.fromtimestamp(server_time / 1000, dt.timezone.utc).date(),
            **{k: (json_text(cm.get(k)) if cm.get(k) is not None else "") for k in COMMON},
            "event_name": json_text(e["en"]),
            "event_time": int(ett) if ett is not None and ett.isdigit() and ett.isascii() else None,
            "kv": e.get("kv"),
        })
    return out


START_EXTRA = ["entry", "open_ad_type", "action", "loading_time", "detail", "extend1", "en"]


def day_of_ms(ms: int) -> dt.date:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()


def as_text(v):
    """A JSON member as text: strings as they are, anything else as its JSON text."""
    return json_text(v)


def event_body(line: str):
    """(server_time, body dict) of a kept event line whose body holds a cm object, else None."""
    if line is None or "start" in line or not shape_ok(line):
        return None
    parts = split_keep_inner(line, "|")
    try:
        body = json.loads(parts[1])
    except ValueError:
        return None
    if not isinstance(body, dict) or not isinstance(body.get("cm"), dict):
        return None
    return int(parts[0]), body


def base_fields(line_id: int, line: str):
    got = event_body(line)
    if got is None:
        return None
    server_time, body = got
    cm = body["cm"]
    row = {"line_id": line_id}
    for k in COMMON:
        row[k] = "" if cm.get(k) is None else as_text(cm[k])
    et = body.get("et")
    row["et"] = None if et is None else json.dumps(et)
    row["server_time"] = server_time
    return row


def start_row(line_id: int, line: str):
    if line is None or "start" not in line or not brace_ok(line):
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    row = {"line_id": line_id}
    for k in COMMON + START_EXTRA:
        row[k] = None if obj.get(k) is None else as_text(obj[k])
    return row


def int_field(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str) and v and v.isascii():
        body = v[1:] if v.startswith("-") else v
        if body and body.isdigit():
            n = int(v)
            return n if -2**31 <= n < 2**31 else None
    return None


def typed_event(ev: dict, fields: list[tuple[str, str]]) -> dict:
    kv = ev["kv"]
    row = {k: ev[k] for k in ["line_id", "pos", "dt", "mid", "uid", "server_time", "event_time"]}
    for name, typ in fields:
        v = kv.get(name) if isinstance(kv, dict) else None
        if typ == "int":
            row[name] = int_field(v)
        else:
            row[name] = None if v is None else as_text(v)
    return row


# ------------------------------------------------------------------ wide-column edits

def merged_table(cells) -> dict:
    """{(row_key, family, qualifier, ts): (value, ttl_ms)} keeping the greatest value, then ttl."""
    out = {}
    for rk, fam, q, ts, value, ttl in cells:
        key = (rk, fam, q, ts)
        cand = (bytes(value), ttl)
        cur = out.get(key)
        if cur is None or (cand[0], -1 if cand[1] is None else cand[1]) > (cur[0], -1 if cur[1] is None else cur[1]):
            out[key] = cand
    return out


def apply_edits(table: dict, edits) -> dict:
    """Replay edits ``(edit_id, op, row_key, family, qualifier, ts, value)`` in edit_id order."""
    t = dict(table)
    for _eid, op, rk, fam, q, ts, value in sorted(edits, key=lambda e: e[0]):
        if op == "put":
            if value is not None and q is not None:
                t[(rk, fam, q, ts)] = (bytes(value), None)
        elif op == "delete_family":
            for k in [k for k in t if k[0] == rk and k[1] == fam and k[3] <= ts]:
                del t[k]
        elif op == "delete_column":
            for k in [k for k in t if k[:3] == (rk, fam, q) and k[3] <= ts]:
                del t[k]
        elif op == "delete_latest":
            older = [k for k in t if k[:3] == (rk, fam, q) and k[3] <= ts]
            if older:
                del t[max(older, key=lambda k: k[3])]
    return t
