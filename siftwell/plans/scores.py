"""Query plans for hourly review scores and score table maintenance."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.times import epoch_millis, parse_day_and_clock, utc_date
from siftwell.hours import HourRange, try_parse_day
from siftwell.jobs import scores as jobs
from siftwell.operators import scores
from siftwell.plans.shared_sql import REVIEWS_CTE, STORED_SCORES_CTE
from siftwell.sources import tables
from siftwell.sources.sandbox import Sandbox
from siftwell.sources.snapshot import Snapshot

_ARCHIVED_HOURS = HourRange(datetime(2022, 10, 31), datetime(2022, 11, 7, 12))


def hourly_review_scores(
    spark: SparkSession, folder: str, date: str = "20221106", hour_of_day: int = 19
) -> DataFrame:
    """Load one hour from its daily archive partition and return the hourly scores table."""
    with Sandbox(spark, folder) as sandbox:
        sandbox.restore_archive()
        jobs.load_hour(spark, sandbox.archive, date, hour_of_day, sandbox.table)
        return tables.hourly_scores(spark, sandbox.table).read()


HOURLY_REVIEW_SCORES_SQL = f"""
WITH {REVIEWS_CTE}
SELECT url, count(*) AS num_reviews, avg(score) AS avg_score, TIMESTAMP '2022-11-06 19:00:00' AS date
FROM reviews
WHERE folder = '20221106' AND hour(posted) = 19
GROUP BY url
"""


def hourly_review_scores_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the hourly scores table for all archived days, simulating a restart halfway through."""
    with Sandbox(spark, folder) as sandbox:
        days = list(filter(None, map(try_parse_day, sandbox.restore_archive().days())))
        for backfill_days in (days[: len(days) // 2], days):
            if backfill_days:
                hours = HourRange.whole_days(backfill_days[0], backfill_days[-1])
                jobs.catch_up(
                    spark,
                    sandbox.archive,
                    hours,
                    sandbox.table,
                    progress=sandbox.checkpoint,
                )
        return tables.hourly_scores(spark, sandbox.table).read()


HOURLY_REVIEW_SCORES_CATCH_UP_SQL = f"""
WITH {REVIEWS_CTE}
SELECT url, count(*) AS num_reviews, avg(score) AS avg_score,
       try_strptime(folder, '%Y%m%d') + to_hours(hour(posted)) AS date
FROM reviews
WHERE try_strptime(folder, '%Y%m%d') IS NOT NULL
GROUP BY url, date
"""


def reviews_hourly_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review count and mean score per URL for every hour in which reviews were posted."""
    return scores.scores_by_post_hour(Snapshot(spark, folder).archived_reviews())


REVIEWS_HOURLY_ALL_SQL = f"""
WITH {REVIEWS_CTE}
SELECT url, count(*) AS num_reviews, avg(score) AS avg_score, post_hour AS date FROM reviews GROUP BY url, post_hour
"""


def reviews_hour_by_post_time(
    spark: SparkSession, folder: str, date: str = "20221106", hour: int = 23
) -> DataFrame:
    """Aggregate one hour's scores by post time, including late reviews in the next day's partition."""
    return jobs.score_hour(
        Sandbox(spark, folder).restore_archive(),
        HourRange.one_hour(date, hour),
        "post_time",
    )


REVIEWS_HOUR_BY_POST_TIME_SQL = f"""
WITH {REVIEWS_CTE}
SELECT url, count(*) AS num_reviews, avg(score) AS avg_score, post_hour AS date,
       count(*) FILTER (folder = '20221107') AS filed_next_day
FROM reviews
WHERE folder IN ('20221106', '20221107') AND post_hour = TIMESTAMP '2022-11-06 23:00:00'
GROUP BY url, post_hour
"""


def reviews_totals_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each URL's total score and review count over the whole archive."""
    return scores.totals_and_counts(Snapshot(spark, folder).archived_reviews())


REVIEWS_TOTALS_COUNTS_SQL = """
SELECT url, count(*) AS num_rows, count(*) FILTER (isfinite(score)) AS num_reviews,
       sum(score) FILTER (isfinite(score)) AS total_score, avg(score) FILTER (isfinite(score)) AS avg_score
FROM review_archive
WHERE url IS NOT NULL
GROUP BY url
"""


def score_table_replace_hours(
    spark: SparkSession, folder: str, hours: HourRange = _ARCHIVED_HOURS
) -> DataFrame:
    """Recompute a range of hours from the archive and return the updated hourly scores table."""
    with Sandbox(spark, folder) as sandbox:
        sandbox.restore_hourly_scores()
        sandbox.restore_archive()
        jobs.replace_hours(spark, sandbox.archive, hours, sandbox.table)
        return tables.hourly_scores(spark, sandbox.table).read()


SCORE_TABLE_REPLACE_HOURS_SQL = f"""
WITH {REVIEWS_CTE}
SELECT url, num_reviews, avg_score, make_timestamp(epoch_us(hour_start)) AS date
FROM score_history
WHERE date < TIMESTAMP '2022-10-31 00:00:00' OR date >= TIMESTAMP '2022-11-07 12:00:00'
UNION ALL
SELECT url, count(*), avg(score), post_hour
FROM reviews
WHERE posted >= TIMESTAMP '2022-10-31 00:00:00' AND posted < TIMESTAMP '2022-11-07 12:00:00'
GROUP BY url, post_hour
"""


def score_table_merge_late(
    spark: SparkSession,
    folder: str,
    archive_start: datetime = datetime(2022, 10, 31, tzinfo=UTC),
) -> DataFrame:
    """Repair the hourly scores table, then merge in late reviews posted before ``archive_start``."""
    with Sandbox(spark, folder) as sandbox:
        sandbox.restore_hourly_scores()
        jobs.repair(spark, sandbox.table)
        late_reviews = sandbox.snapshot.archived_reviews().filter(
            F.col("post_time") < epoch_millis(archive_start)
        )
        jobs.merge_reviews(
            late_reviews, sandbox.table, f"posted before {archive_start.isoformat()}"
        )
        return tables.hourly_scores(spark, sandbox.table).read()


SCORE_TABLE_MERGE_LATE_SQL = f"""
WITH {REVIEWS_CTE}, {STORED_SCORES_CTE},
parts AS (
    SELECT url, date, num_reviews AS reviews, num_reviews * avg_score AS total FROM stored
    UNION ALL
    SELECT url, post_hour, 1, score FROM reviews WHERE posted < TIMESTAMP '2022-10-31 00:00:00'
)
SELECT url, sum(reviews)::BIGINT AS num_reviews, sum(total) / sum(reviews) AS avg_score, date
FROM parts
GROUP BY url, date
"""


def score_table_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate hourly scores appended by reruns and return each retained row with its version count."""
    with Sandbox(spark, folder) as sandbox:
        sandbox.restore_hourly_scores()
        return jobs.repair(spark, sandbox.table).kept


SCORE_TABLE_REPAIR_SQL = f"WITH {STORED_SCORES_CTE} SELECT * FROM stored"


def score_table_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the hourly scores table for backfill planning."""
    return scores.missing_hours(Snapshot(spark, folder).hourly_scores())


SCORE_TABLE_MISSING_HOURS_SQL = """
WITH loaded AS (SELECT DISTINCT date_trunc('hour', make_timestamp(epoch_us(hour_start))) AS hour FROM score_history),
steps AS (SELECT hour + INTERVAL 1 HOUR AS gap_start, lead(hour) OVER (ORDER BY hour) AS gap_end FROM loaded)
SELECT *, date_diff('hour', gap_start, gap_end) AS missing_hours FROM steps WHERE gap_end > gap_start
"""


def score_table_stale_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours within the archive's date range where the stored scores do not match the archive."""
    snapshot = Snapshot(spark, folder)
    reviews = snapshot.archived_reviews()
    day = utc_date(
        parse_day_and_clock(
            F.regexp_extract("file_path", r"\A([0-9]{8})/", 1), F.lit("0000")
        )
    )
    first_day, last_day = (
        reviews.select("file_path").distinct().agg(F.min(day), F.max(day)).first()
    )
    hours = HourRange.whole_days(first_day or date.min, last_day or date.min)
    return scores.stale_hours(snapshot.hourly_scores(), reviews, hours)


SCORE_TABLE_STALE_HOURS_SQL = f"""
WITH {REVIEWS_CTE}, {STORED_SCORES_CTE},
archived AS (SELECT url, post_hour AS date, count(*) AS reviews, avg(score) AS mean FROM reviews GROUP BY ALL),
days AS (SELECT try_strptime(regexp_extract(file_path, '^([0-9]{{8}})/', 1), '%Y%m%d') AS day FROM review_archive)
SELECT date, coalesce(sum(num_reviews), 0)::BIGINT AS stored_reviews,
       coalesce(sum(reviews), 0)::BIGINT AS archived_reviews,
       count(*) - count(num_reviews) AS missing_urls, count(*) - count(reviews) AS extra_urls,
       count(*) FILTER (num_reviews <> reviews OR abs(avg_score - mean) > 1e-9) AS changed_urls
FROM stored FULL JOIN archived USING (url, date)
WHERE date >= (SELECT min(day) FROM days) AND date < (SELECT max(day) + INTERVAL 1 DAY FROM days)
GROUP BY date
HAVING missing_urls + extra_urls + changed_urls > 0
"""


def review_score_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the stored hourly scores by URL and day, by URL, by day, and overall."""
    return scores.roll_up_scores(Snapshot(spark, folder).hourly_scores())


REVIEW_SCORE_ROLLUP_SQL = f"""
WITH {STORED_SCORES_CTE},
days AS (SELECT url, date::DATE AS day, num_reviews AS reviews, num_reviews * avg_score AS total FROM stored)
SELECT ['url_day', 'url', 'day', 'all'][grouping(url, day) + 1] AS level, url, day,
       sum(reviews)::BIGINT AS num_reviews, sum(total) / sum(reviews) AS avg_score
FROM days
GROUP BY CUBE (url, day)
HAVING count(*) > 0
"""
