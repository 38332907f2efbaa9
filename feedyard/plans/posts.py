"""Jobs over landed posts: the current copy of each post and what it says.

A post can be landed several times with rising counts; the current copy is
the landing with the latest fetched_at (ties to the larger retweet_count,
then favorite_count).  Reducing to current posts is one partial aggregation
on id_str, so repeated landings collapse inside each task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.text import (ascii_lower, clean_text, mentions_word, strip_punctuation,
                                     whitespace_tokens, words)
from feedyard.operators.keyed import latest_by_key
from feedyard.operators.ordering import top_k, top_k_per_group
from feedyard.operators.sessions import sessions
from feedyard.operators.stopwords import explode_kept_words
from feedyard.tables import read_table

CURRENT_ORDER = ["fetched_at", "retweet_count", "favorite_count"]
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000


def raw_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_posts")


def current_posts(raw: DataFrame, landings_col: str | None = None) -> DataFrame:
    """One row per id_str: its latest landing, optionally with a landing count."""
    return latest_by_key(raw, ["id_str"], CURRENT_ORDER, landings_col)


def only_fields(raw: DataFrame, paths: Sequence[str]) -> DataFrame:
    """The key, ordering columns and only the listed fields of landed posts.

    ``paths`` are column names or ``struct.field`` paths; a struct keeps its
    nullness and only the named fields, so the Parquet scan reads just
    those leaves and the current-copy shuffle carries nothing else.
    """
    groups: dict[str, list[str]] = {}
    for path in paths:
        top, _, rest = path.partition(".")
        groups.setdefault(top, []).append(rest)
    cols = []
    for top, rests in groups.items():
        if top in ("id_str", *CURRENT_ORDER):
            continue
        if "" in rests:
            cols.append(F.col(top))
        else:
            inner = F.struct(*[F.col(f"{top}.{r}").alias(r) for r in rests])
            cols.append(F.when(F.col(top).isNotNull(), inner).alias(top))
    return raw.select("id_str", *CURRENT_ORDER, *cols)


def _current(spark: SparkSession, root: str, *paths: str) -> DataFrame:
    """Current copy of each post with only the fields in ``paths``."""
    return current_posts(only_fields(raw_posts(spark, root), paths))


def post_id_number(id_str: Column) -> Column:
    """The decimal post id as a number, for numeric ordering."""
    return id_str.try_cast("decimal(38,0)")


def hour_of(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour (independent of the session zone)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


# -- text --------------------------------------------------------------------------------

def clean_post_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of each current post with text: (id_str, clean)."""
    posts = _current(spark, root, "full_text").where(F.col("full_text").isNotNull())
    return posts.select("id_str", clean_text(F.col("full_text")).alias("clean"))


def post_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace-separated tokens of each current post, 1-based positions."""
    posts = _current(spark, root, "full_text")
    return posts.select("id_str", F.posexplode(whitespace_tokens(F.col("full_text")))) \
        .select("id_str", (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("token"))


def post_words_stripped(spark: SparkSession, root: str) -> DataFrame:
    """Each raw token with its ASCII punctuation deleted (possibly '')."""
    tokens = post_tokens(spark, root)
    return tokens.select("id_str", "pos", strip_punctuation(F.col("token")).alias("word"))


def post_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag texts of each current post with entities, in order, repeats kept."""
    posts = _current(spark, root, "entities.hashtags").where(F.col("entities").isNotNull())
    tags = F.coalesce(F.transform(F.col("entities.hashtags"), lambda h: h["text"]),
                      F.array().cast("array<string>"))
    return posts.select("id_str", tags.alias("hashtags"))


def word_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent word pairs of cleaned post texts: occurrences and posts.

    Pairs are generated and sorted inside each post's row, where a pair's first
    occurrence counts the post; so one reduction per pair gives both counts.
    """
    cleaned = clean_post_text(spark, root).select(words(F.col("clean")).alias("w")).where(F.size("w") >= 2)
    following = F.size("w") - 1
    pairs = cleaned.select(F.sort_array(F.arrays_zip(
        F.slice("w", 1, following).alias("w1"), F.slice("w", 2, following).alias("w2"))).alias("p"))
    again = F.transform("p", lambda p, i: F.struct(
        p["w1"].alias("w1"), p["w2"].alias("w2"), p.eqNullSafe(F.get("p", i - 1)).alias("again")))
    return pairs.select(F.inline(again)).groupBy("w1", "w2").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(~F.col("again")).alias("posts"))


def repeated_post_texts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned texts shared by at least two distinct posts."""
    posts = _current(spark, root, "full_text", "user.id").where(F.col("full_text").isNotNull())
    cleaned = posts.select("id_str", F.col("user.id").alias("user_id"),
                           clean_text(F.col("full_text")).alias("clean")).where("clean != ''")
    grouped = cleaned.groupBy("clean").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        F.min_by(F.col("id_str"), post_id_number(F.col("id_str"))).alias("first_id"))
    return grouped.where(F.col("posts") >= 2)


# -- the music feed ---------------------------------------------------------------------------

FEED_COLUMNS = ["id_str", "username", "tweet", "location", "retweet_count", "favorite_count",
                "followers_count", "lang"]


def search_posts(raw: DataFrame, keyword: str, lang: str) -> DataFrame:
    """Posts in ``lang`` mentioning ``keyword`` as a whole word in any case,
    current copy of each, flattened with their author.

    The language test reaches the Parquet scan as a pushed filter.
    """
    matching = raw.where((F.col("lang") == lang) & mentions_word(F.col("full_text"), keyword))
    current = current_posts(only_fields(matching, [
        "full_text", "lang", "user.name", "user.location", "user.followers_count"]))
    return current.select(
        "id_str", F.col("user.name").alias("username"), F.col("full_text").alias("tweet"),
        F.col("user.location").alias("location"), "retweet_count", "favorite_count",
        F.col("user.followers_count").alias("followers_count"), "lang")


def music_posts(raw: DataFrame) -> DataFrame:
    """English posts mentioning the word 'music': the music feed."""
    return search_posts(raw, "music", "en")


def latest_music_posts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` music-feed posts with the highest numeric ids."""
    feed = music_posts(raw_posts(spark, root)).withColumn("_num", post_id_number(F.col("id_str")))
    ranked = top_k(feed, k, [F.desc("_num")])
    return ranked.select("rank", *FEED_COLUMNS)


# -- hashtags, links and engagement ---------------------------------------------------------

HASHTAG_FIELDS = ["lang", "user.id", "entities.hashtags"]


def _hashtag_uses(posts: DataFrame) -> DataFrame:
    tags = posts.select("id_str", "lang", F.col("user.id").alias("user_id"),
                        F.explode(F.col("entities.hashtags")).alias("h"))
    return tags.select("id_str", "lang", "user_id", F.lower(F.col("h.text")).alias("tag")) \
               .where(F.col("tag").isNotNull())


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uses, posts and authors per lower-cased hashtag."""
    uses = _hashtag_uses(_current(spark, root, *HASHTAG_FIELDS))
    return uses.groupBy("tag").agg(F.count(F.lit(1)).alias("uses"),
                                   F.count_distinct("id_str").alias("posts"),
                                   F.count_distinct("user_id").alias("authors"))


def top_hashtags_by_lang(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags per language code (null codes left out)."""
    uses = _hashtag_uses(_current(spark, root, *HASHTAG_FIELDS)).where(F.col("lang").isNotNull())
    counted = uses.groupBy("lang", "tag").agg(F.count(F.lit(1)).alias("uses"))
    ranked = top_k_per_group(counted, ["lang"], k, [F.desc("uses"), F.asc("tag")])
    return ranked.select("lang", "rank", "tag", "uses")


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Posts per unordered pair of different hashtags found together.

    Each post's distinct tags are paired inside its own row, so no shuffle
    precedes the per-pair count and its partial aggregation.
    """
    posts = _current(spark, root, "entities.hashtags").select(
        "id_str", F.array_distinct(F.filter(
            F.transform(F.col("entities.hashtags"), lambda h: F.lower(h["text"])),
            lambda t: t.isNotNull())).alias("tags"))
    tags = F.array_sort(F.col("tags"))
    pairs = F.flatten(F.transform(tags, lambda a, i: F.transform(
        F.slice(tags, i + 2, F.greatest(F.size(tags) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    exploded = posts.where(F.size("tags") >= 2).select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")) \
                   .agg(F.count(F.lit(1)).alias("posts"))


def link_domains(spark: SparkSession, root: str) -> DataFrame:
    """Links, posts and authors per linked web domain (from expanded links)."""
    posts = _current(spark, root, "user.id", "entities.urls")
    links = posts.select("id_str", F.col("user.id").alias("user_id"),
                         F.explode(F.col("entities.urls")).alias("u"))
    url = F.col("u.expanded_url")
    with_domain = links.where(url.contains("://")).select(
        "id_str", "user_id",
        ascii_lower(F.regexp_extract(url, "^.*?://([^/:?#]*)", 1)).alias("domain"))
    return with_domain.groupBy("domain").agg(F.count(F.lit(1)).alias("links"),
                                             F.count_distinct("id_str").alias("posts"),
                                             F.count_distinct("user_id").alias("authors"))


def hourly_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts, authors, English posts and linking posts per UTC hour."""
    posts = _current(spark, root, "created_at", "user.id", "lang", "entities.urls")
    return posts.groupBy(hour_of(F.col("created_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user.id").alias("authors"),
        F.count(F.when(F.col("lang") == "en", 1)).alias("en_posts"),
        F.count(F.when(F.size(F.col("entities.urls")) > 0, 1)).alias("with_links"))


def post_summary_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard figures per language code (null is a group)."""
    posts = _current(spark, root, "lang", "user.id", "user.followers_count")
    return posts.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user.id").alias("authors"),
        F.sum("retweet_count").alias("retweets"),
        F.sum("favorite_count").alias("favorites"),
        F.avg(F.col("user.followers_count").cast("double")).alias("followers_avg"),
        F.max("user.followers_count").alias("followers_max"))


def retweet_share_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Share of posts per language that are retweets marked by a leading 'RT @'."""
    posts = _current(spark, root, "lang", "full_text")
    is_rt = F.coalesce(F.col("full_text").startswith("RT @"), F.lit(False))
    counted = posts.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"),
                                        F.count(F.when(is_rt, 1)).alias("retweets"))
    return counted.withColumn("share", F.col("retweets").cast("double") / F.col("posts"))


def author_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Posts, engagement and active span per author, each post counted once."""
    posts = _current(spark, root, "created_at", "user.id", "user.screen_name").where(
        F.col("user.id").isNotNull())
    latest = F.struct(F.col("created_at"), post_id_number(F.col("id_str")))
    return posts.groupBy(F.col("user.id").alias("user_id")).agg(
        F.max_by(F.col("user.screen_name"), latest).alias("screen_name"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("retweet_count").alias("retweets"),
        F.sum("favorite_count").alias("favorites"),
        F.min("created_at").alias("first_post_at"),
        F.max("created_at").alias("last_post_at"))


def author_activity_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Posts per author and UTC hour, each post counted once."""
    posts = _current(spark, root, "created_at", "user.id").where(F.col("user.id").isNotNull())
    return posts.groupBy(F.col("user.id").alias("user_id"), hour_of(F.col("created_at"))
                         .alias("hour")).agg(F.count("*").alias("posts"))


def author_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each author's posts apart: uses by the author
    times the log of how few authors use the word."""
    posts = _current(spark, root, "full_text", "user.id").where(
        F.col("user.id").isNotNull() & F.col("full_text").isNotNull())
    kept = explode_kept_words(posts.select(F.col("user.id").alias("user_id"), "full_text"),
                              words(clean_text(F.col("full_text"))),
                              read_table(spark, root, "stop_words"), ["user_id"])
    uses = kept.groupBy("user_id", "word").agg(F.count("*").alias("uses"))
    authors = uses.select("user_id").distinct().count()
    spread = uses.groupBy("word").agg(F.count("*").alias("df"))
    score = F.round(F.col("uses") * F.log(F.lit(float(authors)) / F.col("df")), 6)
    scored = uses.join(spread, "word").select("user_id", "word", "uses", score.alias("score"))
    return top_k_per_group(scored, ["user_id"], k, [F.desc("score"), F.asc("word")]).select(
        "user_id", "rank", "word", "uses", "score")


def top_authors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most retweets plus favorites."""
    engaged = author_engagement(spark, root).withColumn(
        "engagement", F.col("retweets") + F.col("favorites"))
    ranked = top_k(engaged, k, [F.desc("engagement"), F.asc("user_id")])
    return ranked.select("rank", "user_id", "screen_name", "engagement")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Posts first landed more than an hour after they were posted."""
    raw = raw_posts(spark, root)
    rank = F.struct(*[F.col(c) for c in CURRENT_ORDER])
    per_post = raw.groupBy("id_str").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max_by(F.struct(F.col("created_at"), F.col("user.id").alias("user_id")), rank)
         .alias("c"))
    lag = F.unix_micros(F.col("first_fetched_at")) - F.unix_micros(F.col("c.created_at"))
    return per_post.where(lag > F.lit(HOUR_MICROS)).select(
        "id_str", F.col("c.user_id").alias("user_id"), F.col("c.created_at").alias("created_at"),
        "first_fetched_at", F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))


def post_upsert_batch(raw: DataFrame) -> DataFrame:
    """Current posts keyed by id_str with their landing counts."""
    current = current_posts(only_fields(raw, ["created_at", "full_text", "lang", "user.id"]),
                            "landings")
    return current.select("id_str", "created_at", "full_text", "lang", "retweet_count",
                          "favorite_count", F.col("user.id").alias("user_id"), "fetched_at",
                          "landings")


def posting_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each author's posting split into sessions separated by more than
    ``gap_minutes`` of silence."""
    posts = _current(spark, root, "created_at", "user.id").where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"), "created_at")
    found = sessions(posts, "user_id", "created_at", gap_minutes * 60 * 1_000_000)
    return found.withColumnRenamed("events", "posts")


# -- sketches ---------------------------------------------------------------------------

def follower_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile author followers per language.

    Each post counts once.  ``percentile_approx`` keeps a bounded summary
    per group; rank error is at most n / ``accuracy``.
    """
    posts = _current(spark, root, "lang", "user.followers_count").where(
        F.col("lang").isNotNull()
                                        & F.col("user.followers_count").isNotNull())
    q = F.percentile_approx(F.col("user.followers_count"), [0.5, 0.9, 0.99], accuracy)
    out = posts.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
    return out.select("lang", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_daily_authors(spark: SparkSession, root: str) -> DataFrame:
    """Exact posts and estimated distinct authors per UTC day of posting."""
    posts = _current(spark, root, "created_at", "user.id")
    return posts.groupBy(utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("user.id", 0.01).alias("authors_est"))


# -- reference SQL (DuckDB) over the landed tables, used as test oracles ---------------------

# Current copy of each post, as a common table expression.
CURRENT_POSTS_CTE = """
cur AS (
  SELECT * FROM raw_posts
  QUALIFY row_number() OVER (PARTITION BY id_str
                             ORDER BY fetched_at DESC, retweet_count DESC, favorite_count DESC) = 1)
"""
# Non-whitespace run as an RE2 class (Unicode White_Space plus U+001C-U+001F excluded).
_NS = ("[^\\t-\\r\\x1c-\\x20\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
       "\\x{202f}\\x{205f}\\x{3000}]+")
CLEAN_TEXT_SQL_EXPR = (
    "trim(regexp_replace(lower(replace(regexp_replace(regexp_replace(regexp_replace("
    "full_text, '(?:www\\.|https?://)" + _NS + "', 'URL', 'g'), '[^\\x00-\\x7f]', '', 'g'), "
    "'@" + _NS + "', 'USER', 'g'), 'RT', '')), '[^a-z1-9]+', ' ', 'g'), ' ')")

CLEAN_POST_TEXT_SQL = f"""
WITH {CURRENT_POSTS_CTE}
SELECT id_str, {CLEAN_TEXT_SQL_EXPR} AS clean FROM cur WHERE full_text IS NOT NULL
"""

POST_HASHTAGS_SQL = f"""
WITH {CURRENT_POSTS_CTE}
SELECT id_str, coalesce(list_transform(entities.hashtags, lambda h: h.text), []::VARCHAR[]) AS hashtags
FROM cur WHERE entities IS NOT NULL
"""

HASHTAG_COUNTS_SQL = f"""
WITH {CURRENT_POSTS_CTE},
uses AS (SELECT id_str, "user".id AS user_id, lower(unnest(entities.hashtags).text) AS tag FROM cur)
SELECT tag, count(*) AS uses, count(DISTINCT id_str) AS posts, count(DISTINCT user_id) AS authors
FROM uses WHERE tag IS NOT NULL GROUP BY tag
"""

TOP_HASHTAGS_BY_LANG_SQL = f"""
WITH {CURRENT_POSTS_CTE},
uses AS (SELECT lang, lower(unnest(entities.hashtags).text) AS tag FROM cur WHERE lang IS NOT NULL),
counted AS (SELECT lang, tag, count(*) AS uses FROM uses WHERE tag IS NOT NULL GROUP BY lang, tag)
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY uses DESC, tag) AS INTEGER) AS rank,
       tag, uses
FROM counted QUALIFY rank <= 10
"""

LINK_DOMAINS_SQL = f"""
WITH {CURRENT_POSTS_CTE},
links AS (SELECT id_str, "user".id AS user_id, unnest(entities.urls).expanded_url AS url FROM cur)
SELECT translate(regexp_extract(url, '^.*?://([^/:?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                 'abcdefghijklmnopqrstuvwxyz') AS domain, count(*) AS links,
       count(DISTINCT id_str) AS posts, count(DISTINCT user_id) AS authors
FROM links WHERE url LIKE '%://%' GROUP BY 1
"""

HOURLY_POST_COUNTS_SQL = f"""
WITH {CURRENT_POSTS_CTE}
SELECT date_trunc('hour', created_at) AS hour, count(*) AS posts,
       count(DISTINCT "user".id) AS authors, count(*) FILTER (WHERE lang = 'en') AS en_posts,
       count(*) FILTER (WHERE len(entities.urls) > 0) AS with_links
FROM cur GROUP BY 1
"""

POST_SUMMARY_BY_LANG_SQL = f"""
WITH {CURRENT_POSTS_CTE}
SELECT lang, count(*) AS posts, count(DISTINCT "user".id) AS authors,
       sum(retweet_count) AS retweets, sum(favorite_count) AS favorites,
       avg("user".followers_count) AS followers_avg, max("user".followers_count) AS followers_max
FROM cur GROUP BY lang
"""

RETWEET_SHARE_BY_LANG_SQL = f"""
WITH {CURRENT_POSTS_CTE}
SELECT lang, count(*) AS posts,
       count(*) FILTER (WHERE starts_with(full_text, 'RT @')) AS retweets,
       (count(*) FILTER (WHERE starts_with(full_text, 'RT @')))::DOUBLE / count(*) AS share
FROM cur GROUP BY lang
"""

AUTHOR_ENGAGEMENT_SQL = f"""
WITH {CURRENT_POSTS_CTE}
SELECT "user".id AS user_id,
       arg_max("user".screen_name, (epoch_us(created_at)::HUGEINT * 100000000000000000000
                                    + id_str::HUGEINT)) AS screen_name,
       count(*) AS posts, sum(retweet_count) AS retweets, sum(favorite_count) AS favorites,
       min(created_at) AS first_post_at, max(created_at) AS last_post_at
FROM cur WHERE "user".id IS NOT NULL GROUP BY 1
"""

LATE_ARRIVALS_SQL = f"""
WITH {CURRENT_POSTS_CTE},
firsts AS (SELECT id_str, min(fetched_at) AS first_fetched_at FROM raw_posts GROUP BY id_str)
SELECT cur.id_str, cur."user".id AS user_id, cur.created_at, f.first_fetched_at,
       (epoch_us(f.first_fetched_at) - epoch_us(cur.created_at)) // 1000000 AS lag_seconds
FROM cur JOIN firsts f USING (id_str)
WHERE epoch_us(f.first_fetched_at) - epoch_us(cur.created_at) > 3600000000
"""

POST_UPSERT_SQL = f"""
WITH {CURRENT_POSTS_CTE},
n AS (SELECT id_str, count(*) AS landings FROM raw_posts GROUP BY id_str)
SELECT id_str, created_at, full_text, lang, retweet_count, favorite_count, "user".id AS user_id,
       fetched_at, landings
FROM cur JOIN n USING (id_str)
"""

POST_FEED_SQL = """
WITH m AS (
  SELECT * FROM raw_posts
  WHERE lang = 'en' AND regexp_matches(full_text, '(?i)(^|[^\\pL\\pN_])music([^\\pL\\pN_]|$)')
  QUALIFY row_number() OVER (PARTITION BY id_str
                             ORDER BY fetched_at DESC, retweet_count DESC, favorite_count DESC) = 1)
SELECT id_str, "user".name AS username, full_text AS tweet, "user".location AS location,
       retweet_count, favorite_count, "user".followers_count AS followers_count, lang
FROM m
"""

REPEATED_POST_TEXTS_SQL = f"""
WITH {CURRENT_POSTS_CTE},
c AS (SELECT id_str, "user".id AS user_id, {CLEAN_TEXT_SQL_EXPR} AS clean
      FROM cur WHERE full_text IS NOT NULL)
SELECT clean, count(*) AS posts, count(DISTINCT user_id) AS authors,
       arg_min(id_str, id_str::HUGEINT) AS first_id
FROM c WHERE clean <> '' GROUP BY clean HAVING count(*) >= 2
"""

POSTING_SESSIONS_SQL = f"""
WITH {CURRENT_POSTS_CTE},
p AS (SELECT "user".id AS user_id, created_at,
             lag(created_at) OVER (PARTITION BY "user".id ORDER BY created_at) AS prev
      FROM cur WHERE "user".id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL
                              OR epoch_us(created_at) - epoch_us(prev) > 1800000000
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY created_at
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM p)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS posts
FROM s GROUP BY user_id, session
"""

_WS = ("[\\t-\\r\\x1c-\\x20\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
       "\\x{202f}\\x{205f}\\x{3000}]+")

POST_TOKENS_SQL = f"""
WITH {CURRENT_POSTS_CTE},
t AS (SELECT id_str, list_filter(regexp_split_to_array(full_text, '{_WS}'), lambda x: x <> '')
                     AS tokens
      FROM cur WHERE full_text IS NOT NULL)
SELECT id_str, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS pos, unnest(tokens) AS token
FROM t
"""

STRIP_PUNCTUATION_SQL = f"""
WITH toks AS ({POST_TOKENS_SQL})
SELECT id_str, pos, regexp_replace(token, '[!-/:-@\\[-`{{-~]', '', 'g') AS word FROM toks
"""

WORD_BIGRAMS_SQL = f"""
WITH c AS ({CLEAN_POST_TEXT_SQL}),
w AS (SELECT id_str, string_split(clean, ' ') AS ws FROM c WHERE clean <> ''),
p AS (SELECT id_str, ws, unnest(generate_series(1, len(ws) - 1)) AS i FROM w WHERE len(ws) >= 2)
SELECT ws[i] AS w1, ws[i + 1] AS w2, count(*) AS pairs, count(DISTINCT id_str) AS posts
FROM p GROUP BY 1, 2
"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH {CURRENT_POSTS_CTE},
t AS (SELECT id_str, unnest(list_distinct(list_filter(
          list_transform(entities.hashtags, lambda h: lower(h.text)), lambda x: x IS NOT NULL)))
          AS tag
      FROM cur)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM t a JOIN t b ON a.id_str = b.id_str AND a.tag < b.tag
GROUP BY 1, 2
"""

TOP_AUTHORS_SQL = f"""
WITH e AS ({AUTHOR_ENGAGEMENT_SQL})
SELECT CAST(row_number() OVER (ORDER BY retweets + favorites DESC, user_id) AS INTEGER) AS rank,
       user_id, screen_name, retweets + favorites AS engagement
FROM e ORDER BY rank LIMIT 20
"""

LATEST_MUSIC_POSTS_SQL = f"""
WITH f AS ({POST_FEED_SQL})
SELECT CAST(row_number() OVER (ORDER BY id_str::HUGEINT DESC) AS INTEGER) AS rank, *
FROM f ORDER BY rank LIMIT 100
"""

AUTHOR_ACTIVITY_BY_HOUR_SQL = f"""
WITH {CURRENT_POSTS_CTE}
SELECT "user".id AS user_id, date_trunc('hour', created_at) AS hour, count(*) AS posts
FROM cur WHERE "user".id IS NOT NULL GROUP BY 1, 2
"""

AUTHOR_KEYWORDS_SQL = f"""
WITH {CURRENT_POSTS_CTE},
w AS (SELECT "user".id AS user_id, unnest(string_split({CLEAN_TEXT_SQL_EXPR}, ' ')) AS word
      FROM cur WHERE "user".id IS NOT NULL AND full_text IS NOT NULL),
uses AS (SELECT user_id, word, count(*) AS uses FROM w
         WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
         GROUP BY 1, 2),
scored AS (SELECT user_id, word, uses,
                  round(uses * ln((SELECT count(DISTINCT user_id) FROM uses)
                                  / count(*) OVER (PARTITION BY word)), 6) AS score FROM uses)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, word) AS INTEGER)
       AS rank, word, uses, score
FROM scored QUALIFY rank <= 10
"""
