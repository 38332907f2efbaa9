"""Jobs against their reference SQL, on regular and deliberately odd tables."""

import pytest

from feedyard.plans import graph, landing, posts, topics, warehouse
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    ("clean_post_text", posts.clean_post_text, posts.CLEAN_POST_TEXT_SQL),
    ("post_hashtags", posts.post_hashtags, posts.POST_HASHTAGS_SQL),
    ("hashtag_counts", posts.hashtag_counts, posts.HASHTAG_COUNTS_SQL),
    ("top_hashtags_by_lang", posts.top_hashtags_by_lang, posts.TOP_HASHTAGS_BY_LANG_SQL),
    ("link_domains", posts.link_domains, posts.LINK_DOMAINS_SQL),
    ("hourly_post_counts", posts.hourly_post_counts, posts.HOURLY_POST_COUNTS_SQL),
    ("post_summary_by_lang", posts.post_summary_by_lang, posts.POST_SUMMARY_BY_LANG_SQL),
    ("retweet_share_by_lang", posts.retweet_share_by_lang, posts.RETWEET_SHARE_BY_LANG_SQL),
    ("author_engagement", posts.author_engagement, posts.AUTHOR_ENGAGEMENT_SQL),
    ("late_arrivals", posts.late_arrivals, posts.LATE_ARRIVALS_SQL),
    ("post_upsert", lambda s, r: posts.post_upsert_batch(posts.raw_posts(s, r)),
     posts.POST_UPSERT_SQL),
    ("music_posts", lambda s, r: posts.music_posts(posts.raw_posts(s, r)), posts.POST_FEED_SQL),
    ("repeated_post_texts", posts.repeated_post_texts, posts.REPEATED_POST_TEXTS_SQL),
    ("posting_sessions", posts.posting_sessions, posts.POSTING_SESSIONS_SQL),
    ("post_tokens", posts.post_tokens, posts.POST_TOKENS_SQL),
    ("strip_punctuation", posts.post_words_stripped, posts.STRIP_PUNCTUATION_SQL),
    ("word_bigrams", posts.word_bigrams, posts.WORD_BIGRAMS_SQL),
    ("hashtag_cooccurrence", posts.hashtag_cooccurrence, posts.HASHTAG_COOCCURRENCE_SQL),
    ("top_authors", posts.top_authors, posts.TOP_AUTHORS_SQL),
    ("latest_music_posts", posts.latest_music_posts, posts.LATEST_MUSIC_POSTS_SQL),
    ("author_activity_by_hour", posts.author_activity_by_hour, posts.AUTHOR_ACTIVITY_BY_HOUR_SQL),
    ("author_keywords", posts.author_keywords, posts.AUTHOR_KEYWORDS_SQL),
    ("mention_reciprocity", graph.mention_reciprocity, graph.MENTION_RECIPROCITY_SQL),
    ("mention_edges", graph.mention_edges, graph.MENTION_EDGES_SQL),
    ("topic_partition_offsets", topics.topic_partition_offsets,
     topics.TOPIC_PARTITION_OFFSETS_SQL),
    ("out_of_order_messages", topics.out_of_order_messages, topics.OUT_OF_ORDER_MESSAGES_SQL),
    ("repeated_messages", topics.repeated_messages, topics.REPEATED_MESSAGES_SQL),
    ("response_status_summary", landing.response_status_summary,
     landing.RESPONSE_STATUS_SUMMARY_SQL),
    ("archive_collapse_repeats", warehouse.archive_collapse_repeats,
     warehouse.ARCHIVE_COLLAPSE_REPEATS_SQL),
    ("export_scan", warehouse.export_scan, warehouse.EXPORT_SCAN_SQL),
    ("export_rejects", warehouse.export_rejects, warehouse.EXPORT_REJECTS_SQL),
    ("warehouse_load", warehouse.warehouse_load, warehouse.WAREHOUSE_LOAD_SQL),
    ("warehouse_order_by_id", warehouse.warehouse_order_by_id,
     warehouse.WAREHOUSE_ORDER_BY_ID_SQL),
    ("current_cells", warehouse.current_cells, warehouse.CURRENT_CELLS_SQL),
    ("cells_to_profiles", warehouse.cells_to_profiles, warehouse.CELLS_TO_PROFILES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, dataset, name, job, sql):
    root = data_dir(dataset)
    assert_same(job(spark, root), duck(root, sql))
