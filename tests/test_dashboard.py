import datetime as dt
import json
from collections import Counter

import pytest
from postlens.plans import dashboard as D
from tests.brute import _body, _instant, _last_by, hashtags, pages
from tests.conftest import data_dir
from tests.oracle import assert_same

USER_FIELDS = ("id", "username", "name", "description", "location", "profile_image_url", "pinned_tweet_id",
               "created_at", "protected", "verified", "public_metrics")
POST_FIELDS = ("id", "text", "author_id", "created_at", "lang", "reply_settings", "edit_history_tweet_ids",
               "public_metrics", "attachments", "geo")


def expected_insights(folder):
    """The insights in plain Python, from distinct posts, users and media per hour."""
    posts, users, media = {}, {}, {}
    for *_, text in pages(folder):
        body = _body(text) or {}
        side = body.get("includes") or {}
        by_user, by_key = _last_by(side.get("users"), "id"), _last_by(side.get("media"), "media_key")
        for p in body.get("data") or []:
            time = _instant(p.get("created_at"))
            if not p.get("id") or time is None:
                continue
            hour = time.strftime("%Y%m%d%H")
            posts[json.dumps([p.get(f) for f in POST_FIELDS], sort_keys=True)] = (time, hashtags(p.get("text")) or [])
            if (u := by_user.get(p.get("author_id"))) and u["id"]:
                users[json.dumps([hour, *(u.get(f) for f in USER_FIELDS)], sort_keys=True)] = u
            keys = (p.get("attachments") or {}).get("media_keys") or [None]
            if (m := by_key.get(keys[0])) and keys[0]:
                media[hour, m["media_key"], m.get("type")] = m.get("type")
    best = {}
    for u in users.values():
        n = (u.get("public_metrics") or {}).get("followers_count")
        if u.get("username") is not None and n is not None:
            best[u["username"]] = max(n, best.get(u["username"], 0))

    def tier(u):
        n = (u.get("public_metrics") or {}).get("followers_count") or 0
        return "High" if n > 5000 else "Middle" if n >= 1000 else "Low"

    def top(counts):
        return dict(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10])

    found = {
        "top_hashtags": top(Counter(t for _, tags in posts.values() for t in tags)),
        "top_users": top(best),
        "posts_by_weekday": Counter(t.strftime("%A") for t, _ in posts.values()),
        "media_type_counts": Counter(t for t in media.values() if t is not None),
        "popularity_counts": Counter(map(tier, users.values())),
    }
    return {(name, label, n) for name, values in found.items() for label, n in values.items()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_dashboard_equals_plain_python(spark, sf):
    folder = data_dir(sf)
    found = [tuple(r) for r in D.dashboard_from_pages(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_insights(folder)


def test_post_report_matches_sql(spark):
    assert_same(D.warehouse_post_report(spark, data_dir("odd")), D.WAREHOUSE_POST_REPORT_SQL, data_dir("odd"))
