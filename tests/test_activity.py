"""Reports on accounts, posts and hashtags against plain Python versions."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postlens.operators.trends import find_bursts, hashtag_rules
from postlens.plans import reports, search, storage
from postlens.plans.inputs import landing, search_terms
from tests.conftest import data_dir
from tests.oracle import norm

SOURCES = ["odd", "sf0.001"]
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=SOURCES)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return landing(spark, folder).collect()


def result(df):
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def close(found, want, keys):
    """Rows are equal, apart from rounding in the columns after the first ``keys``."""
    found, want = ({r[:keys]: r[keys:] for r in rows} for rows in (found, want))
    assert found.keys() == want.keys()
    assert all(a == pytest.approx(b, rel=1e-9, abs=1e-9) for k in want for a, b in zip(found[k], want[k]))


def test_posts_have_the_profile_of_their_time(spark, folder, rows):
    history = defaultdict(list)
    for v in reports.user_profile_history(spark, folder).collect():
        history[v["user_id"]].append(v)
    first = {}
    for r in rows:
        batch, author = first.get(r["id"], (math.inf, None))
        if r["batch_id"] < batch:
            first[r["id"]] = r["batch_id"], r["author_id"]
        elif r["batch_id"] == batch and r["author_id"] is not None:
            first[r["id"]] = batch, max(r["author_id"], author or "")
    want = set()
    for post, (batch, author) in first.items():
        held = [v for v in history[author] if v["from_batch"] <= batch < (v["until_batch"] or math.inf)]
        profile = [held[0][c] for c in ("version", "username", "verified", "user_popularity")] if held else [None] * 4
        want.add((post, batch, author, *profile))
    assert result(reports.posts_with_profiles(spark, folder)) == want


def test_sessions_end_at_pauses(spark, folder, rows):
    times = defaultdict(dict)
    for r in rows:
        if r["author_id"] is not None:
            mine = times[r["author_id"]]
            mine[r["id"]] = min(r["created_at"], mine.get(r["id"], r["created_at"]))
    want = set()
    for author, posts in times.items():
        session = []
        for t in [*sorted(posts.values()), None]:
            if session and (t is None or t - session[-1] >= dt.timedelta(minutes=30)):
                want.add((author, session[0], session[-1], len(session)))
                session = []
            session.append(t)
    assert result(reports.posting_sessions(spark, folder)) == want


def test_sessions_cross_midnight_and_stop_at_half_an_hour(spark):
    from postlens.operators.activity import posting_sessions
    start = dt.datetime(2024, 3, 4, 23, 10)
    minutes = [0, 29, 58, 87, 117, 130]  # made up: the fifth follows after exactly 30 minutes
    df = spark.createDataFrame([("a", str(i), start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)],
                               "author_id string, id string, created_at timestamp")
    found = sorted((r["session_start"], r["posts"]) for r in posting_sessions(df).collect())
    assert found == [(start, 4), (start + dt.timedelta(minutes=117), 2)]


def test_likes_between_deliveries(spark, folder, rows):
    likes, created = defaultdict(dict), {}
    for r in rows:
        created[r["id"]] = min(r["created_at"], created.get(r["id"], r["created_at"]))
        if (n := r["public_metrics_like_count"]) is not None:
            at = dt.datetime(2024, 3, 4) + dt.timedelta(minutes=5) * (r["batch_id"] - 1)
            likes[r["id"]][at] = max(n, likes[r["id"]].get(at, n))
    want = set()
    for post, seen in likes.items():
        for (t0, n0), (t1, n1) in itertools.pairwise(sorted(seen.items())):
            for age in range(max(0, math.ceil((t0 - created[post]) / HOUR)), math.floor((t1 - created[post]) / HOUR) + 1):
                want.add((post, age, n0 + (n1 - n0) * ((created[post] + age * HOUR - t0) / (t1 - t0))))
    # The hour of a delivery lies in two spans, with one value up to rounding.
    close(result(reports.likes_by_age(spark, folder)), want, 2)


def tagged(rows):
    posts = defaultdict(set)
    for r in rows:
        posts[r["id"]].update(r["hashtags"] or ())
    return {k: v for k, v in posts.items() if v}


def plain_rules(posts, least):
    count = Counter(frozenset(s) for tags in posts for n in range(1, len(tags) + 1) for s in itertools.combinations(tags, n))
    return {(tuple(sorted(s - {t})), t, n, n / count[s - {t}], n / count[s - {t}] / (count[frozenset([t])] / len(posts)))
            for s, n in count.items() if len(s) > 1 and n >= least for t in s}


def test_rules_count_all_frequent_sets(spark, folder, rows):
    posts = list(tagged(rows).values())
    close(result(reports.hashtag_rules(spark, folder)), plain_rules(posts, max(3, math.ceil(len(posts) / 1000))), 3)


def test_rules_without_posts(spark):
    assert hashtag_rules(landing(spark, data_dir()).limit(0)).count() == 0


def plain_bursts(r, d):
    """Runs of the cheapest sequence of states among all of them, and how each state costs."""
    p = sum(r) / sum(d)
    cost = [[-n * math.log(q) - (m - n) * math.log1p(-q) for n, m in zip(r, d)] for q in (p, 2 * p)]

    def price(states):
        return sum(cost[s][i] for i, s in enumerate(states)) + 3 * sum(b > a for a, b in itertools.pairwise((0, *states)))

    best = min(itertools.product((0, 1), repeat=len(r)), key=lambda s: (round(price(s), 9), sum(s)))
    runs = [[i for i, _ in g] for burst, g in itertools.groupby(enumerate(best), key=lambda x: x[1]) if burst]
    return [(g[0], len(g), sum(r[i] for i in g), sum(cost[0][i] - cost[1][i] for i in g)) for g in runs]


def test_bursts_are_the_cheapest_states():
    import random
    draw, bursts = random.Random(5), 0
    for _ in range(150):
        d = [draw.choice((0, 5, 20, 40)) for _ in range(10)]
        r = [min(n, draw.choice((0, 0, 0, 1, 2, 12))) for n in d]
        if not 0 < 2 * sum(r) < sum(d):
            continue
        uses = [{"hour": i, "posts": r[i], "tagged": d[i], "before": sum(d[:i])} for i in range(10) if r[i]]
        found, want = [tuple(b.values()) for b in find_bursts(uses, sum(r), sum(d))], plain_bursts(r, d)
        assert [b[:3] for b in found] == [b[:3] for b in want]
        assert [b[3] for b in found] == pytest.approx([b[3] for b in want])
        bursts += len(want)
    assert bursts > 30


def test_bursts_of_landed_posts(spark, folder, rows):
    """The same states by a plain pass over every hour."""
    tags, created = tagged(rows), {}
    for r in rows:
        created[r["id"]] = min(r["created_at"], created.get(r["id"], r["created_at"]))
    hour = {p: int((created[p] - dt.datetime(1970, 1, 1)) / HOUR) for p in tags}
    first, last = min(hour.values()), max(hour.values())
    d = Counter(hour.values())
    by_tag = defaultdict(Counter)
    for p, some in tags.items():
        for t in some:
            by_tag[t][hour[p]] += 1
    want = set()
    for tag, r in by_tag.items():
        p = r.total() / d.total()
        if 2 * p >= 1:
            continue
        calm, burst, calm_runs, burst_runs = 0.0, -math.inf, (), ()
        for h in range(first, last + 1):
            gain = r[h] * math.log(2) + (d[h] - r[h]) * (math.log1p(-2 * p) - math.log1p(-p))
            stay, enter = burst, calm - 3
            if stay > enter:
                s, n, posts, strength = burst_runs[-1]
                new = stay + gain, (*burst_runs[:-1], (s, n + 1, posts + r[h], strength + gain))
            else:
                new = enter + gain, (*calm_runs, (h, 1, r[h], gain))
            if burst > calm:
                calm, calm_runs = burst, burst_runs
            burst, burst_runs = new
        for s, n, posts, strength in burst_runs if burst > calm else calm_runs:
            want.add((tag, dt.datetime(1970, 1, 1) + s * HOUR, n, posts, strength))
    close(result(reports.hashtag_bursts(spark, folder)), want, 4)


def test_index_answers_like_a_reading_of_all_texts(spark, folder, rows):
    def words(text):
        found, word = [], ""
        for c in text + " ":
            if c == "_" or c.isalpha() or c.isnumeric():
                word += c
            elif word:
                found.append(word.lower())
                word = ""
        return found

    searches = [r["term"] for r in search_terms(spark, folder).where("active").collect()] + list(search.PHRASES)
    want = Counter()
    for r in rows:
        said = words(r["text"] or "")
        for s in searches:
            asked = words(s)
            n = sum(said[i:i + len(asked)] == asked for i in range(len(said)))
            if n:
                want[s, r["id"]] = max(n, want[s, r["id"]])
    assert result(search.search_index(spark, folder)) == {(*k, n) for k, n in want.items()}


def test_index_reads_only_its_postings_and_takes_batches_once(spark, tmp_path):
    from postlens.operators.search_index import SearchIndex
    index = SearchIndex(spark, str(tmp_path / "index"))
    assert index.search(["a b"]).count() == 0
    # Made-up posts, one of them with an edited text.
    posts = spark.createDataFrame([("1", "a b a b, A-b"), ("1", "a b"), ("2", "b a"), ("3", None), (None, "a b")], "id string, text string")
    for batch in ("one", "one", "two"):
        index.add(posts, batch)
    found = index.search(["a b", "b A", "a a", "b", "?", "a b"])
    assert result(found) == {("a b", "1", 3), ("b A", "1", 2), ("b A", "2", 1), ("b", "1", 3), ("b", "2", 1)}
    assert {f.split("/index/")[1].split("/")[0] for f in found.inputFiles()} == {"batch=one", "batch=two"}


def test_exported_rows_and_relations(spark, folder, rows):
    accounts = {r["user_id"] for r in rows if r["user_username"] in ("campus_daily", "matchday_live")} - {None}
    want = Counter()
    for r in rows:
        for a in accounts:
            relations = {"author": a in (r["author_id"], r["user_id"]), "reply": a == r["in_reply_to_user_id"],
                         "mention": any(m.get("id") == a for m in r["entities_mentions"] or ())}
            want.update((a, name, r["id"]) for name, holds in relations.items() if holds)
    assert result(storage.account_export(spark, folder)) == {(*k, n) for k, n in want.items()}


def test_each_account_gets_whole_rows_in_its_own_folder(spark, tmp_path):
    from postlens.operators.upkeep import export_accounts
    posts = landing(spark, data_dir())
    asked = posts.where("author_id IS NOT NULL").groupBy("author_id").count().orderBy(F.desc("count")).limit(2)
    accounts = [r[0] for r in asked.collect()]
    export_accounts(posts, spark.createDataFrame([(a,) for a in accounts], "account_id string"), str(tmp_path / "out"))
    assert {p.name for p in (tmp_path / "out").glob("account_id=*")} == {f"account_id={a}" for a in accounts}
    mine = spark.read.schema(posts.schema).parquet(str(tmp_path / "out" / f"account_id={accounts[0]}"))
    written, landed = (Counter(norm(r) for r in df.where(F.col("author_id") == accounts[0]).collect()) for df in (mine, posts))
    assert written == landed
