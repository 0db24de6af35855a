"""Query plans for service health reports."""

from pyspark.sql import DataFrame, SparkSession

from siftwell.models.anomalies import score_hours
from siftwell.operators import services
from siftwell.plans.shared_sql import LOGS_CTE, unnest_words
from siftwell.sources import tables
from siftwell.sources.sandbox import Sandbox
from siftwell.sources.snapshot import Snapshot
from siftwell.sources.text import stream_lines
from siftwell.streaming.logs import start_error_counts
from siftwell.streaming.runner import Run, monitor_query


def _read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).log_lines()


def service_hourly_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log volume, active pod count and error rate per service and hour."""
    return services.hourly_health(_read_log_lines(spark, folder))


SERVICE_HOURLY_HEALTH_SQL = f"""
WITH {LOGS_CTE}
SELECT category, hour_start, count(*) AS num_lines, sum(strlen(raw_line))::BIGINT AS num_bytes,
       count(DISTINCT pod_name) AS num_pods, count(*) FILTER (severity = 'WARNING') AS num_warnings,
       count(*) FILTER (is_error) AS num_errors, num_errors / num_lines AS error_rate
FROM timed
GROUP BY category, hour_start
"""


def service_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group each service's consecutive hours with a high error rate into incidents."""
    return services.incidents(_read_log_lines(spark, folder))


SERVICE_INCIDENTS_SQL = f"""
WITH {LOGS_CTE},
bad AS (
    SELECT category, hour_start, count(*) AS lines, count(*) FILTER (is_error) AS errors
    FROM timed GROUP BY category, hour_start HAVING errors >= 3 AND 5 * errors >= lines
),
runs AS (SELECT *, hour_start - to_hours(rank() OVER (PARTITION BY category ORDER BY hour_start)) AS run FROM bad)
SELECT category, min(hour_start) AS incident_start, max(hour_start) + INTERVAL 1 HOUR AS incident_end,
       sum(lines)::BIGINT AS num_lines, sum(errors)::BIGINT AS num_errors, max(errors / lines) AS peak_error_rate
FROM runs
GROUP BY category, run
"""


def service_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps longer than one hour in each service's logs."""
    return services.silences(_read_log_lines(spark, folder))


SERVICE_SILENCES_SQL = f"""
WITH {LOGS_CTE},
steps AS (
    SELECT category, entry_time, lead(entry_time) OVER (PARTITION BY category ORDER BY entry_time) AS resumed,
           max(entry_time) OVER () AS end_of_logs
    FROM timed
)
SELECT category, entry_time AS silent_from, coalesce(resumed, end_of_logs) AS silent_until, resumed IS NULL AS ongoing
FROM steps
WHERE silent_until > silent_from + INTERVAL 3600 SECONDS
"""


def service_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the error rate of each service release with that of the previous release."""
    return services.releases(_read_log_lines(spark, folder))


SERVICE_RELEASES_SQL = f"""
WITH {LOGS_CTE},
releases AS (
    SELECT category, release, min(entry_time) AS first_seen, max(entry_time) AS last_seen, count(*) AS num_lines,
           avg(is_error::INT) AS error_rate
    FROM timed WHERE release IS NOT NULL GROUP BY category, release
)
SELECT *, lag(release) OVER in_order AS previous_release, lag(error_rate) OVER in_order AS previous_error_rate
FROM releases
WINDOW in_order AS (PARTITION BY category ORDER BY first_seen, release)
"""


def log_templates_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log message templates that appear or disappear with each service release."""
    return services.template_changes(_read_log_lines(spark, folder))


LOG_TEMPLATES_BY_RELEASE_SQL = f"""
WITH {LOGS_CTE},
masked AS (
    SELECT *, coalesce(array_to_string([
               if(regexp_full_match(run, '[A-Za-z]*[0-9][A-Za-z0-9]*|[a-f]{{8,}}'), '#', run)
               FOR run IN regexp_extract_all(split_part(message, chr(10), 1), '[A-Za-z0-9]+|[^A-Za-z0-9]+')
           ], ''), '') AS template
    FROM timed WHERE release IS NOT NULL AND message IS NOT NULL
),
used AS (
    SELECT category, release, template, count(*) AS num_lines, min(line_id) AS example_line_id FROM masked GROUP BY ALL
),
steps AS (
    SELECT category, release, lag(release) OVER (PARTITION BY category ORDER BY min(entry_time), release) AS earlier
    FROM masked GROUP BY category, release
)
SELECT steps.category, steps.release, earlier AS previous_release, template,
       if(used.release = earlier, 'vanished', 'appeared') AS change, num_lines, example_line_id
FROM steps JOIN used ON steps.category = used.category AND used.release IN (steps.release, earlier)
WHERE earlier IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY steps.category, steps.release, template) = 1
"""


def service_request_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return request counts and latency percentiles per service endpoint."""
    return services.request_latency(_read_log_lines(spark, folder))


SERVICE_REQUEST_LATENCY_SQL = f"""
WITH {LOGS_CTE},
messages AS (
    SELECT category, split(split_part(message, chr(10), 1), ' ') AS parts FROM logs WHERE category IS NOT NULL
),
requests AS (
    SELECT category, parts[1] AS method,
           array_to_string([
               if(regexp_full_match(step, '[0-9]+'), '#', step) FOR step IN split(split_part(parts[2], '?', 1), '/')
           ], '/') AS endpoint,
           try_cast(regexp_extract(parts[4], '^([0-9]{{1,9}})ms$', 1) AS BIGINT) AS ms
    FROM messages
    WHERE regexp_full_match(parts[1], '[A-Z]+') AND parts[2] LIKE '/%' AND regexp_full_match(parts[3], '[0-9]{{3}}')
),
endpoints AS (
    SELECT category, method, endpoint, count(*) AS total, count(ms) AS n, list(ms ORDER BY ms NULLS LAST) AS times
    FROM requests GROUP BY ALL
)
SELECT category, method, endpoint, total AS num_requests, n AS timed_requests, times[(50 * n + 99) // 100] AS p50_ms,
       times[(95 * n + 99) // 100] AS p95_ms, times[(99 * n + 99) // 100] AS p99_ms, times[n] AS max_ms
FROM endpoints
"""


def service_error_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Find service pairs with positively correlated hourly error rates to help trace cascading failures."""
    return services.error_correlation(_read_log_lines(spark, folder))


SERVICE_ERROR_CORRELATION_SQL = f"""
WITH {LOGS_CTE},
rates AS (SELECT category, hour_start, count(*) FILTER (is_error) / count(*) AS rate FROM timed GROUP BY ALL)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS shared_hours, corr(a.rate, b.rate) AS correlation
FROM rates a JOIN rates b ON a.hour_start = b.hour_start AND a.category < b.category
GROUP BY a.category, b.category
HAVING shared_hours >= 12 AND min(a.rate) < max(a.rate) AND min(b.rate) < max(b.rate) AND correlation >= 0.5
"""


def log_error_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Group each service's error messages by pattern, with counts and first and last seen timestamps."""
    return services.error_patterns(_read_log_lines(spark, folder))


LOG_ERROR_PATTERNS_SQL = f"""
WITH {LOGS_CTE}
SELECT category, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern,
       count(*) AS num_lines, min(entry_time) AS first_seen, max(entry_time) AS last_seen,
       min(line_id) AS example_line_id
FROM timed
WHERE is_error AND message IS NOT NULL
GROUP BY ALL
"""


def service_distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most distinctive words in each service's log messages."""
    return services.distinctive_words(_read_log_lines(spark, folder))


SERVICE_DISTINCTIVE_WORDS_SQL = f"""
WITH {LOGS_CTE},
used AS (SELECT category, {unnest_words("message")} AS word FROM logs WHERE category IS NOT NULL),
counted AS (
    SELECT category, word, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS num_categories
    FROM used GROUP BY category, word
)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY occurrences / num_categories DESC, word))::INT AS position,
       word, occurrences, num_categories, occurrences / num_categories AS weight
FROM counted
QUALIFY position <= 10
"""


def stream_service_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the logs across a query restart and return each service's five-minute windows that contain errors."""
    with Sandbox(spark, folder) as sandbox:
        for _ in sandbox.deliver_logs():
            lines = stream_lines(spark, f"{sandbox.logs}/**/*")
            monitor_query(
                start_error_counts(lines, Run(sandbox.checkpoint), sandbox.table)
            )
        return services.windows_with_errors(
            tables.service_windows(spark, sandbox.table).read()
        )


STREAM_SERVICE_ERRORS_SQL = f"""
WITH {LOGS_CTE}
SELECT time_bucket(INTERVAL 300 SECONDS, entry_time) AS window_start, category, count(*) AS num_lines,
       count(*) FILTER (is_error) AS num_errors, num_errors / num_lines AS error_rate
FROM timed
GROUP BY window_start, category
HAVING num_errors > 0
"""


def log_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute anomaly scores per service and hour from log volume, severity distribution and message text."""
    return score_hours(_read_log_lines(spark, folder))
