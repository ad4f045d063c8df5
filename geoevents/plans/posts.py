"""Post jobs: tag geotagged posts with counties and count keywords.

A post's keywords are its text lower-cased and split at every comma, with
nothing trimmed, so ``' sale'`` and ``'sale'`` are different keywords and a
search word matches only elements equal to it character for character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.functions.columns import finite_double, has_keyword, parse_post_time, split_keywords
from geoevents.operators.aggregates import top_k_per_group
from geoevents.operators.sketches import heavy_hitters
from geoevents.plans.common import COUNTY_TAG, county_index, prepared_posts_of, split_readable, tag_posts, write_typed
from geoevents.plans.sql_fragments import WITH_TAGGED_POSTS
from geoevents.session import work_path
from geoevents.sources import tables as T

# Search word of the single-keyword post jobs.
DEFAULT_KEYWORD = "click"
# Search words of the multi-keyword map job.
DEFAULT_KEYWORDS = ("click", "sale", "music")


def prepare_posts_job(posts: DataFrame, counties_index, output: str) -> DataFrame:
    """Write ``CountyID, keywords, Timestamp`` rows as Parquet, replacing earlier output."""
    from geoevents.plans.common import prepared_posts

    prepared_posts(posts, counties_index).write.mode("overwrite").parquet(output)
    return posts.sparkSession.read.parquet(output)


def prepare_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Tag posts with their county, split their keywords and write the table."""
    out = work_path(spark, "prepared_posts")
    return prepare_posts_job(T.posts(spark, folder), county_index(spark, folder), out)


def posts_per_county_name(spark: SparkSession, folder: str) -> DataFrame:
    """(post row, county) pairs per county name; counties sharing a name merge."""
    t = tag_posts(T.posts(spark, folder).select("Longitude", "Latitude"), county_index(spark, folder))
    return t.groupBy(F.col(T.COUNTY_NAME).alias("County")).agg(F.count(F.lit(1)).alias("Count"))


def posts_per_county(spark: SparkSession, folder: str) -> DataFrame:
    """Post rows per county code, keeping counties with equal names apart."""
    t = tag_posts(T.posts(spark, folder).select("Longitude", "Latitude"), county_index(spark, folder))
    return t.groupBy(T.COUNTY_KEY, T.COUNTY_NAME).agg(F.count(F.lit(1)).alias("count"))


def post_county_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (post id, county code) pairs of the point-in-polygon join."""
    t = tag_posts(T.posts(spark, folder).select("id", "Longitude", "Latitude"), county_index(spark, folder))
    return t.select("id", T.COUNTY_KEY).distinct()


def keyword_count_by_county_of(prepared: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Rows holding the keyword, per county; a row counts once however often it holds it."""
    return (
        prepared.where(has_keyword("keywords", keyword))
        .groupBy(COUNTY_TAG)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def keyword_count_by_county(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Per-county count of posts whose keywords include one given word."""
    return keyword_count_by_county_of(prepared_posts_of(spark, folder), keyword)


def keyword_counts_by_county_multi_of(prepared: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per-county counts for several keywords in one scan and one shuffle."""
    words = F.array(*[F.lit(k) for k in keywords])
    hits = F.filter(words, lambda k: F.coalesce(F.array_contains(F.col("keywords"), k), F.lit(False)))
    return (
        prepared.select(COUNTY_TAG, F.explode(hits).alias("keyword"))
        .groupBy("keyword", COUNTY_TAG)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def keyword_counts_by_county_multi(spark: SparkSession, folder: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per-county counts for a list of keywords, one map layer per keyword."""
    return keyword_counts_by_county_multi_of(prepared_posts_of(spark, folder), keywords)


def post_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyword with the posts holding it and its total occurrences.

    With a row's elements in order, the first of each run of equal ones counts for the posts.
    """
    words = T.posts(spark, folder).select(F.sort_array(split_keywords("text")).alias("kw"))
    marked = F.transform(
        "kw",
        lambda word, i: F.struct(word.alias("keyword"), (~word.eqNullSafe(F.get("kw", i - 1))).alias("first")),
    )
    return (
        words.select(F.inline(marked))
        .groupBy("keyword")
        .agg(F.count_if("first").alias("posts"), F.count(F.lit(1)).alias("occurrences"))
    )


def top_keywords_per_county(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` keywords held by most posts of each county (ties by keyword)."""
    prepared = prepared_posts_of(spark, folder)
    counts = (
        prepared.select(COUNTY_TAG, F.explode(F.array_distinct("keywords")).alias("keyword"))
        .where(F.col("keyword") != "")
        .groupBy(COUNTY_TAG, "keyword")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    return top_k_per_group(counts, COUNTY_TAG, "keyword", "posts", k)


def keyword_monthly_trend(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Posts per ``yyyy-MM`` month whose keywords include the word, over all posts."""
    p = T.posts(spark, folder).select("Timestamp", "text")
    return (
        p.where(has_keyword(split_keywords("text"), keyword))
        .groupBy(F.date_format(parse_post_time("Timestamp"), "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def approx_keyword_heavy_hitters(
    spark: SparkSession, folder: str, support: float = 0.01, error: float = 0.0005
) -> DataFrame:
    """Frequent keywords (held by at least ``support`` of all posts) with estimated counts."""
    p = T.posts(spark, folder).select(F.array_distinct(split_keywords("text")).alias("kw"))
    return heavy_hitters(p, "kw", support=support, error=error, ignore=("",))


def distinct_posts_job(posts: DataFrame, output: str) -> DataFrame:
    """Drop repeated deliveries (rows with equal ids are copies) and write Parquet."""
    posts.dropDuplicates(["id"]).write.mode("overwrite").parquet(output)
    return posts.sparkSession.read.parquet(output)


def distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct post id, all columns unchanged."""
    return distinct_posts_job(T.posts(spark, folder), work_path(spark, "distinct_posts"))


def typed_posts_frames(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct posts as typed rows and a quarantine of ``id, column``."""
    return split_readable(staged_posts(posts), "column")


def staged_posts(posts: DataFrame) -> DataFrame:
    """Distinct posts in typed columns, with the first column that could not be read.

    The quarantine names the first failing column in the order Timestamp,
    Longitude, Latitude, text.
    """
    d = posts.dropDuplicates(["id"])
    ts = parse_post_time("Timestamp")
    lon = finite_double("Longitude")
    lat = finite_double("Latitude")
    reason = (
        F.when(ts.isNull(), F.lit("Timestamp"))
        .when(lon.isNull(), F.lit("Longitude"))
        .when(lat.isNull(), F.lit("Latitude"))
        .when(F.col("text").isNull(), F.lit("text"))
    )
    return d.select(
        "id",
        ts.alias("event_time"),
        lon.alias("lon"),
        lat.alias("lat"),
        split_keywords("text").alias("keywords"),
        "lang",
        reason.alias("_ge_reason"),
    )


def typed_posts_job(posts: DataFrame, output: str, quarantine: str) -> DataFrame:
    return write_typed(staged_posts(posts), output, quarantine, "column")


def typed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts in typed columns; unreadable rows go to a separate quarantine table."""
    base = work_path(spark, "typed_posts")
    return typed_posts_job(T.posts(spark, folder), f"{base}/posts", f"{base}/quarantine")


# ---------------------------------------------------------------- reference SQL (DuckDB)

POSTS_PER_COUNTY_NAME_SQL = WITH_TAGGED_POSTS + "SELECT NAME AS County, count(*) AS Count FROM tagged_posts GROUP BY NAME"

POSTS_PER_COUNTY_SQL = WITH_TAGGED_POSTS + "SELECT GEOID, NAME, count(*) AS count FROM tagged_posts GROUP BY GEOID, NAME"

POST_COUNTY_PAIRS_SQL = WITH_TAGGED_POSTS + "SELECT DISTINCT id, GEOID FROM tagged_posts"

KEYWORD_COUNT_BY_COUNTY_SQL = WITH_TAGGED_POSTS + """
SELECT GEOID AS CountyID, count(*) AS count FROM tagged_posts
WHERE list_contains(string_split(lower(text), ','), 'click') GROUP BY GEOID
"""

KEYWORD_MONTHLY_TREND_SQL = """
SELECT strftime(try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month, count(*) AS posts
FROM posts WHERE list_contains(string_split(lower(text), ','), 'click') GROUP BY 1
"""

POST_KEYWORD_COUNTS_SQL = """
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS rid, string_split(lower(text), ',') AS kw FROM posts WHERE text IS NOT NULL),
e AS (SELECT rid, unnest(kw) AS keyword FROM p)
SELECT keyword, count(DISTINCT rid) AS posts, count(*) AS occurrences FROM e GROUP BY keyword
"""

PREPARE_POSTS_SQL = WITH_TAGGED_POSTS + """
SELECT GEOID AS CountyID, string_split(lower(text), ',') AS keywords, Timestamp FROM tagged_posts
"""

KEYWORD_COUNTS_BY_COUNTY_MULTI_SQL = WITH_TAGGED_POSTS + """
SELECT keyword, GEOID AS CountyID, count(*) AS count
FROM tagged_posts JOIN (VALUES ('click'), ('sale'), ('music')) k(keyword) ON list_contains(string_split(lower(text), ','), keyword)
GROUP BY ALL
"""

TOP_KEYWORDS_PER_COUNTY_SQL = WITH_TAGGED_POSTS + """
, words AS (SELECT GEOID AS CountyID, unnest(list_distinct(string_split(lower(text), ','))) AS keyword FROM tagged_posts),
counts AS (SELECT CountyID, keyword, count(*) AS posts FROM words WHERE keyword <> '' GROUP BY ALL)
SELECT CountyID, CAST(row_number() OVER (PARTITION BY CountyID ORDER BY posts DESC, keyword) AS INTEGER) AS rank, keyword, posts
FROM counts QUALIFY rank <= 5
"""

DISTINCT_POSTS_SQL = "SELECT DISTINCT * FROM posts"
