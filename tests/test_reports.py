import random

import pytest

from postlens.plans import reports as R
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (R.trending_hashtags_daily, R.TRENDING_HASHTAGS_DAILY_SQL),
    (R.engagement_by_hashtag, R.ENGAGEMENT_BY_HASHTAG_SQL),
    (R.user_engagement_totals, R.USER_ENGAGEMENT_TOTALS_SQL),
    (R.posts_per_hour, R.POSTS_PER_HOUR_SQL),
    (R.redelivered_posts, R.REDELIVERED_POSTS_SQL),
    (R.user_tier_changes, R.USER_TIER_CHANGES_SQL),
    (R.posts_by_country, R.POSTS_BY_COUNTRY_SQL),
    (R.language_mix, R.LANGUAGE_MIX_SQL),
    (R.mention_counts, R.MENTION_COUNTS_SQL),
    (R.reference_counts, R.REFERENCE_COUNTS_SQL),
    (R.edited_posts, R.EDITED_POSTS_SQL),
    (R.conversation_sizes, R.CONVERSATION_SIZES_SQL),
    (R.reply_threads, R.REPLY_THREADS_SQL),
    (R.hashtag_check, R.HASHTAG_CHECK_SQL),
    (R.author_daily_activity, R.AUTHOR_DAILY_ACTIVITY_SQL),
    (R.username_changes, R.USERNAME_CHANGES_SQL),
    (R.media_reuse, R.MEDIA_REUSE_SQL),
    (R.hashtag_first_seen, R.HASHTAG_FIRST_SEEN_SQL),
    (R.user_profile_history, R.USER_PROFILE_HISTORY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    folder = data_dir(sf)
    assert_same(job(spark, folder), sql, folder)


def test_reply_threads_hot_root_chain_and_loop(spark):
    from postlens.operators.threads import reply_threads
    # Made-up reply links: 300 replies to one root, a chain of depth 5, a loop.
    links = ([("r", None)] + [(f"c{i}", "r") for i in range(300)] + [("a0", None)]
             + [(f"a{i}", f"a{i - 1}") for i in range(1, 6)] + [("7", "8"), ("8", "9"), ("9", "7")])
    df = spark.createDataFrame(
        [(i, [{"type": "replied_to", "id": p}] if p else []) for i, p in links],
        "id string, referenced_tweets array<map<string,string>>")
    out = {r.id: (r.root_id, r.depth) for r in reply_threads(df).collect()}
    assert len(out) == len(links)
    assert out["c5"] == ("r", 1) and out["r"] == ("r", 0) and out["a5"] == ("a0", 5)
    assert (out["7"], out["8"], out["9"]) == (("7", 0), ("7", 2), ("7", 1))


def plain_threads(rows):
    """Roots and depths by following one parent after another."""
    landed, parent = {i for i, _ in rows}, {}
    for i, p in rows:
        if p in landed and (i not in parent or int(p) < int(parent[i])):
            parent[i] = p

    def thread(i):
        path = [i]
        while path[-1] in parent and parent[path[-1]] not in path:
            path.append(parent[path[-1]])
        if path[-1] not in parent:
            return path[-1], len(path) - 1
        loop = path[path.index(parent[path[-1]]):]
        root = min(loop, key=int)
        return root, path.index(root)

    return {i: thread(i) for i in landed}


def test_reply_threads_equal_plain_walks(spark):
    from postlens.operators.threads import reply_threads
    # Made-up replies: loops, posts that name themselves, several and absent parents.
    draw = random.Random(7)
    rows = [(str(i), str(draw.randint(1, 260))) for i in range(1, 200) for _ in range(draw.choice((1, 1, 2)))]
    rows += [("300", "300"), ("301", "300"), ("302", "04"), ("302", "2"), ("303", "10"), ("303", "9")]
    df = spark.createDataFrame([(i, [{"type": "quoted", "id": "1"}, {"type": "replied_to", "id": p}]) for i, p in rows],
                               "id string, referenced_tweets array<map<string,string>>")
    found = reply_threads(df).collect()
    assert len(found) == len({i for i, _ in rows})
    assert {r["id"]: (r["root_id"], r["depth"]) for r in found} == plain_threads(rows)
