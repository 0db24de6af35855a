"""Batch query plans for review messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.jobs import messages as jobs
from siftwell.operators import messages
from siftwell.operators.lateness import lateness_profile
from siftwell.plans.shared_sql import DELIVERIES_CTE, REVIEWS_CTE
from siftwell.sources import tables
from siftwell.sources.sandbox import Sandbox
from siftwell.sources.snapshot import Snapshot
from siftwell.sources.topic import read_messages


def _read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return messages.parse_reviews(Snapshot(spark, folder).messages())


def reviews_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid deliveries into typed review records."""
    return _read_deliveries(spark, folder).drop("receive_time")


REVIEWS_PARSE_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT message_id, publish_time, url, score, post_time, processing_time FROM deliveries
"""


def reviews_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid deliveries and return them with their payload size and rejection reason."""
    with Sandbox(spark, folder) as sandbox:
        jobs.quarantine_rejects(sandbox.snapshot.messages(), sandbox.output)
        payload_bytes = (
            F.coalesce(F.length("payload"), F.lit(0))
            .cast("bigint")
            .alias("payload_bytes")
        )
        return jobs.read_rejects(spark, sandbox.output).select(
            "message_id", "receive_time", payload_bytes, "reason"
        )


REVIEWS_REJECTS_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT message_id, receive_time, coalesce(octet_length(payload), 0) AS payload_bytes, reason
FROM checked
WHERE reason IS NOT NULL
"""


def reviews_publish_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Republish archived reviews and return each payload with the fields extracted by the streaming job's parser."""
    with Sandbox(spark, folder) as sandbox:
        jobs.republish(sandbox.snapshot.archived_reviews(), sandbox.output)
        published = messages.validate_messages(read_messages(spark, sandbox.output))
        return published.select(
            F.col("payload").cast("string"),
            "url",
            F.col("score").alias("review"),
            "post_time",
        )


PUBLISHED_VALUES_SQL = (
    f"WITH {REVIEWS_CTE} SELECT url, score AS review, post_time FROM reviews"
)


def reviews_window_backfill(
    spark: SparkSession, folder: str, window_seconds: int = 60
) -> DataFrame:
    """Backfill the window statistics table from retained messages using the given window duration."""
    with Sandbox(spark, folder) as sandbox:
        jobs.backfill_window_stats(
            sandbox.snapshot.messages(), sandbox.table, window_seconds
        )
        return tables.window_stats(spark, sandbox.table).read()


REVIEWS_WINDOW_BACKFILL_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT date_trunc('minute', publish_time) AS window_start, window_start + INTERVAL 60 SECONDS AS window_end, url,
       count(*) AS num_reviews, avg(score) AS score,
       date_trunc('second', min(receive_time)) AS first_date, date_trunc('second', max(receive_time)) AS last_date
FROM deliveries
GROUP BY window_start, url
"""


def reviews_reconcile_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return discrepancies between hourly aggregates by publish time and by post time."""
    return messages.reconcile_clocks(_read_deliveries(spark, folder))


REVIEWS_RECONCILE_CLOCKS_SQL = f"""
WITH {DELIVERIES_CTE},
hours AS (
    SELECT url, date_trunc('hour', publish_time) AS publish_hour, date_trunc('hour', posted) AS post_hour
    FROM deliveries
),
by_publish AS (
    SELECT url, publish_hour AS hour_start, count(*) AS reviews, count(*) FILTER (post_hour <> publish_hour) AS moved
    FROM hours GROUP BY ALL
),
by_post AS (
    SELECT url, post_hour AS hour_start, count(*) AS reviews, count(*) FILTER (post_hour <> publish_hour) AS moved
    FROM hours GROUP BY ALL
)
SELECT url, hour_start, coalesce(by_publish.reviews, 0) AS published, coalesce(by_post.reviews, 0) AS posted,
       coalesce(by_publish.moved, 0) AS moved_in, coalesce(by_post.moved, 0) AS moved_out
FROM by_publish FULL JOIN by_post USING (url, hour_start)
WHERE moved_in > 0 OR moved_out > 0
"""


def review_repeat_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate reviews per hour, split into broker redeliveries and producer resends."""
    return messages.repeat_rates(_read_deliveries(spark, folder))


REVIEW_REPEAT_RATES_SQL = f"""
WITH {DELIVERIES_CTE},
dated AS (
    SELECT *, date_trunc('hour', min(publish_time) OVER (PARTITION BY url, score, post_time)) AS hour_start
    FROM deliveries
)
SELECT hour_start, count(DISTINCT (url, score, post_time)) AS num_reviews,
       count(*) - count(DISTINCT (url, score, post_time, message_id)) AS redelivered,
       count(*) - redelivered - num_reviews AS resent, 1 - num_reviews / count(*) AS surplus_share
FROM dated
GROUP BY hour_start
"""


def review_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of deliveries that five-minute windows would drop as late for each grace period."""
    return lateness_profile(_read_deliveries(spark, folder))


REVIEW_LATENESS_PROFILE_SQL = f"""
WITH {DELIVERIES_CTE},
behind AS (
    SELECT max(publish_time) OVER earlier - (stats_window + INTERVAL 300 SECONDS) AS overdue
    FROM deliveries
    WINDOW earlier AS (ORDER BY epoch_us(receive_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT grace_seconds, count(*) FILTER (overdue >= to_seconds(grace_seconds)) AS late_reviews,
       count(*) AS num_reviews, late_reviews / num_reviews AS late_share
FROM (SELECT overdue, unnest([0, 10, 60, 300, 900, 3600, 14400, 86400]) AS grace_seconds FROM behind)
GROUP BY grace_seconds
"""


def approx_review_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate hourly quantiles of post-to-publish and publish-to-receive latency."""
    return messages.delay_quantiles(_read_deliveries(spark, folder))


SORTED_DELAYS_SQL = f"""
WITH {DELIVERIES_CTE},
delays AS (
    SELECT unnest(['publish', 'receive']) AS stage, date_trunc('hour', publish_time) AS hour_start,
           unnest([epoch_us(publish_time) // 1000 - post_time,
                   epoch_us(receive_time) // 1000 - epoch_us(publish_time) // 1000]) AS ms
    FROM deliveries
)
SELECT stage, hour_start, list(ms ORDER BY ms) FROM delays GROUP BY ALL
"""
