"""Brute-force Python versions of the page jobs, for small test tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re

import duckdb

# Same rule as the library's hashtag pattern, with Python's Unicode \w
# restricted to letters, digits and underscore.
_WORD = r"[^\W]"


def _is_word(ch: str) -> bool:
    return ch == "_" or ch.isalpha() or ch.isnumeric() or ch.isdigit()


def hashtags(text: str | None) -> list[str] | None:
    if text is None:
        return None
    out, i, n = [], 0, len(text)
    while i < n:
        if text[i] == "#" and (i == 0 or not _is_word(text[i - 1])):
            j = i + 1
            while j < n and _is_word(text[j]):
                j += 1
            run = text[i + 1:j]
            if re.search("[a-zA-Z]", run):
                out.append("#" + run)
            i = j
        else:
            i += 1
    return out


def pages(folder: str) -> list[tuple]:
    con = duckdb.connect()
    path = os.path.join(folder, "search_pages.parquet")
    return con.execute(
        f"SELECT page_id, term, round_no, fetched_at, body FROM read_parquet('{path}')").fetchall()


def _body(b):
    try:
        return json.loads(b)
    except Exception:
        return None


def _last_by(entries, key):
    seen = {}
    for e in entries or []:
        seen[e.get(key)] = e
    return seen


def page_posts(folder):
    rows = []
    for pid, _, _, _, body in pages(folder):
        b = _body(body) or {}
        for i, p in enumerate(b.get("data") or []):
            rows.append((pid, i, p.get("id"), p.get("author_id"), p.get("created_at"), p.get("text"),
                         p.get("lang"), tuple((p.get("attachments") or {}).get("media_keys"))
                         if (p.get("attachments") or {}).get("media_keys") is not None else None,
                         (p.get("geo") or {}).get("place_id"),
                         (p.get("public_metrics") or {}).get("like_count")))
    return rows


def page_users(folder):
    rows = []
    for pid, _, _, _, body in pages(folder):
        b = _body(body) or {}
        for uid, u in _last_by((b.get("includes") or {}).get("users"), "id").items():
            m = u.get("public_metrics") or {}
            rows.append((pid, uid, u.get("username"), u.get("verified"), u.get("protected"),
                         m.get("followers_count"), m.get("following_count"), m.get("tweet_count")))
    return rows


def page_media(folder):
    rows = []
    for pid, _, _, _, body in pages(folder):
        b = _body(body) or {}
        for k, m in _last_by((b.get("includes") or {}).get("media"), "media_key").items():
            rows.append((pid, k, m.get("type")))
    return rows


def page_places(folder):
    rows = []
    for pid, _, _, _, body in pages(folder):
        b = _body(body) or {}
        for k, p in _last_by((b.get("includes") or {}).get("places"), "id").items():
            geo = p.get("geo") or {}
            bbox = geo.get("bbox")
            if bbox is not None and not isinstance(bbox, str):
                bbox = json.dumps(bbox, separators=(",", ":"))
            rows.append((pid, k, p.get("name"), p.get("full_name"), p.get("country"),
                         p.get("country_code"), p.get("place_type"), bbox))
    return rows


def _instant(text):
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ")
        return t
    except Exception:
        return None


def enrich(folder):
    rows = []
    for pid, _, rnd, _, body in pages(folder):
        b = _body(body) or {}
        inc = b.get("includes") or {}
        users = _last_by(inc.get("users"), "id")
        media = _last_by(inc.get("media"), "media_key")
        places = _last_by(inc.get("places"), "id")
        for p in b.get("data") or []:
            keys = (p.get("attachments") or {}).get("media_keys") or []
            u = users.get(p.get("author_id")) if p.get("author_id") is not None else None
            m = media.get(keys[0]) if keys and keys[0] is not None else None
            pl_id = (p.get("geo") or {}).get("place_id")
            pl = places.get(pl_id) if pl_id is not None else None
            rows.append((pid, p.get("id"), p.get("author_id"), _instant(p.get("created_at")), rnd,
                         tuple(hashtags(p.get("text"))) if p.get("text") is not None else None,
                         (u or {}).get("username"), ((u or {}).get("public_metrics") or {}).get("followers_count"),
                         (m or {}).get("media_key"), (m or {}).get("type"),
                         (pl or {}).get("id"), (pl or {}).get("place_type")))
    return rows


def duplicate_pages(folder):
    ps = sorted(pages(folder), key=lambda r: (r[3], r[0]))
    first = {}
    rows = []
    for pid, term, rnd, _, body in ps:
        k = (term, hashlib.sha256(body.encode()).hexdigest())
        if k in first:
            rows.append((pid, first[k][0], rnd - first[k][1]))
        else:
            first[k] = (pid, rnd)
    return rows


def lookup_misses(folder):
    rows = []
    for pid, _, _, _, body in pages(folder):
        b = _body(body) or {}
        inc = b.get("includes") or {}
        uids = {u.get("id") for u in inc.get("users") or []}
        mids = {m.get("media_key") for m in inc.get("media") or []}
        plids = {p.get("id") for p in inc.get("places") or []}
        data = b.get("data") or []
        a = m = pl = 0
        for p in data:
            if p.get("author_id") is not None and p.get("author_id") not in uids:
                a += 1
            keys = (p.get("attachments") or {}).get("media_keys") or []
            if keys and keys[0] is not None and keys[0] not in mids:
                m += 1
            g = (p.get("geo") or {}).get("place_id")
            if g is not None and g not in plids:
                pl += 1
        rows.append((pid, len(data), a, m, pl))
    return rows
