"""Query plans for URL review reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siftwell.models.clusters import cluster_urls
from siftwell.models.forecast import forecast_volume
from siftwell.operators import ratings, trends
from siftwell.plans.shared_sql import REVIEWS_CTE
from siftwell.sources.snapshot import Snapshot

_HOURLY_TOTALS_CTE = """
hourly AS (SELECT url, post_hour AS hour_start, count(*) AS num_reviews, sum(score) AS total FROM reviews GROUP BY ALL)
"""


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).archived_reviews()


def top_urls_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most reviewed URLs per hour."""
    return trends.top_urls_per_hour(_reviews(spark, folder))


TOP_URLS_PER_HOUR_SQL = f"""
WITH {REVIEWS_CTE}, {_HOURLY_TOTALS_CTE}
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY num_reviews DESC, url))::INT AS position, url,
       num_reviews, total / num_reviews AS avg_score,
       num_reviews / sum(num_reviews) OVER (PARTITION BY hour_start) AS share
FROM hourly
QUALIFY position <= 5
"""


def url_rolling_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each URL's review count and mean score over the trailing 24 hours."""
    return trends.rolling_scores(_reviews(spark, folder))


URL_ROLLING_SCORES_SQL = f"""
WITH {REVIEWS_CTE}, {_HOURLY_TOTALS_CTE}
SELECT url, hour_start, num_reviews, (sum(num_reviews) OVER last_day)::BIGINT AS reviews_24h,
       sum(total) OVER last_day / sum(num_reviews) OVER last_day AS avg_score_24h
FROM hourly
WINDOW last_day AS (PARTITION BY url ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
"""


def review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes in each URL's hourly review count relative to the preceding 24 hours."""
    return trends.review_bursts(_reviews(spark, folder))


REVIEW_BURSTS_SQL = f"""
WITH {REVIEWS_CTE}, {_HOURLY_TOTALS_CTE}
SELECT url, hour_start, num_reviews, total / num_reviews AS avg_score,
       coalesce(sum(num_reviews) OVER day_before, 0)::BIGINT AS baseline_reviews,
       sum(total) OVER day_before / sum(num_reviews) OVER day_before AS baseline_score
FROM hourly
WINDOW day_before AS (
    PARTITION BY url ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY num_reviews >= 8 AND 4 * num_reviews > baseline_reviews
"""


def url_score_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each URL's daily mean score and its day-over-day change."""
    return trends.score_movers(_reviews(spark, folder))


URL_SCORE_MOVERS_SQL = f"""
WITH {REVIEWS_CTE},
daily AS (SELECT url, posted::DATE AS day, count(*) AS num_reviews, avg(score) AS avg_score FROM reviews GROUP BY ALL)
SELECT later.*, earlier.num_reviews AS previous_reviews, earlier.avg_score AS previous_score,
       later.avg_score - earlier.avg_score AS score_change
FROM daily AS later JOIN daily AS earlier ON later.url = earlier.url AND later.day = earlier.day + 1
"""


def approx_distinct_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of reviewed URLs per day and over the trailing week."""
    return trends.distinct_urls(_reviews(spark, folder))


URLS_BY_DAY_SQL = f"WITH {REVIEWS_CTE} SELECT posted::DATE, count(*), list(DISTINCT url) FROM reviews GROUP BY ALL"


def url_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank URLs by Bayesian average, which shrinks scores based on few reviews toward the global mean."""
    return ratings.leaderboard(_reviews(spark, folder))


URL_LEADERBOARD_SQL = f"""
WITH {REVIEWS_CTE},
scored AS (
    SELECT url, count(*) AS num_reviews, avg(score) AS avg_score,
           (sum(score) + 10 * (SELECT sum(score) / count(*) FROM reviews)) / (count(*) + 10) AS weighted_score
    FROM reviews GROUP BY url
)
SELECT *, row_number() OVER (ORDER BY weighted_score DESC, num_reviews DESC, url) AS position FROM scored
"""


def url_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each URL's score distribution and median score."""
    return ratings.score_distribution(_reviews(spark, folder))


URL_SCORE_DISTRIBUTION_SQL = f"""
WITH {REVIEWS_CTE},
counts AS (SELECT url, score, count(*) AS num_reviews FROM reviews GROUP BY ALL),
urls AS (SELECT url, count(*) AS total, median(score) AS median_score FROM reviews GROUP BY url)
SELECT url, score, num_reviews, num_reviews / total AS share,
       sum(num_reviews) OVER (PARTITION BY url ORDER BY score) / total AS cumulative_share, median_score
FROM counts JOIN urls USING (url)
"""


def site_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate review scores by normalized hostname."""
    return ratings.site_scores(_reviews(spark, folder))


SITE_SCORES_SQL = rf"""
WITH {REVIEWS_CTE},
hosts AS (
    SELECT url, score,
           translate(trim(url, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
           regexp_extract(folded, '^https?://(?:[^/?#]*@)?([^/?#]*)', 1) AS authority,
           regexp_replace(regexp_replace(authority, ':[0-9]+$', ''), '^www\.', '') AS host
    FROM reviews
)
SELECT coalesce(nullif(host, ''), '(none)') AS site, count(DISTINCT url) AS num_urls, count(*) AS num_reviews,
       avg(score) AS avg_score
FROM hosts
GROUP BY site
"""


def url_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each URL's first and last review timestamps and its latest score."""
    return ratings.url_summary(_reviews(spark, folder))


URL_SUMMARY_SQL = f"""
WITH {REVIEWS_CTE}
SELECT url, count(*) AS num_reviews, min(posted) AS first_posted, max(posted) AS last_posted,
       count(DISTINCT posted::DATE) AS active_days,
       first(score ORDER BY post_time DESC, processing_time DESC, score DESC) AS latest_score
FROM reviews
GROUP BY url
"""


def url_robust_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an outlier-resistant score for each URL."""
    return ratings.robust_scores(_reviews(spark, folder))


SCORES_BY_URL_SQL = (
    f"WITH {REVIEWS_CTE} SELECT url, list(score) FROM reviews GROUP BY url"
)


def url_rating_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster URLs by their ratings: disliked (1), neutral (2), liked (3) and polarizing (4)."""
    return cluster_urls(_reviews(spark, folder))


def forecast_review_volume(
    spark: SparkSession, folder: str, day: date = date(2022, 11, 6)
) -> DataFrame:
    """Forecast each URL's hourly review counts for ``day`` from the previous six days, and include the actuals."""
    return forecast_volume(_reviews(spark, folder), day)


FLAT_FORECAST_SQL = f"""
WITH {REVIEWS_CTE}
SELECT count(*) / (6 * 24 * count(DISTINCT url)) FROM reviews WHERE posted::DATE BETWEEN '2022-10-31' AND '2022-11-05'
"""
