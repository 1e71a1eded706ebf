import pytest

from postlens.plans import warehouse as W
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (W.load_dim_post, W.DIM_POST_SQL),
    (W.load_dim_user, W.DIM_USER_SQL),
    (W.load_dim_place, W.DIM_PLACE_SQL),
    (W.load_dim_media, W.DIM_MEDIA_SQL),
    (W.incremental_dim_post, W.INCREMENTAL_DIM_POST_SQL),
    (W.incremental_dim_user, W.INCREMENTAL_DIM_USER_SQL),
    (W.incremental_dim_place, W.INCREMENTAL_DIM_PLACE_SQL),
    (W.incremental_dim_media, W.INCREMENTAL_DIM_MEDIA_SQL),
    (W.build_fact_post_engagement, W.FACT_POST_ENGAGEMENT_SQL),
    (W.build_fact_user_activity, W.FACT_USER_ACTIVITY_SQL),
    (W.build_fact_user_posts, W.FACT_USER_POSTS_SQL),
    (W.build_fact_totals, W.FACT_TOTALS_SQL),
    (W.top_hashtags, W.TOP_HASHTAGS_SQL),
    (W.top_users, W.TOP_USERS_SQL),
    (W.posts_by_weekday, W.POSTS_BY_WEEKDAY_SQL),
    (W.media_type_counts, W.MEDIA_TYPE_COUNTS_SQL),
    (W.popularity_counts, W.POPULARITY_COUNTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    folder = data_dir(sf)
    assert_same(job(spark, folder), sql, folder)
