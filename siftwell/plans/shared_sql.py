"""Common table expressions for the DuckDB statements in this package. All timestamps are timezone-naive UTC."""

# reviews: archived reviews with a non-null URL, a finite score and an in-range post time.
REVIEWS_CTE = """
reviews AS (
    SELECT *,
           make_timestamp(post_time * 1000) AS posted,
           date_trunc('hour', make_timestamp(post_time * 1000)) AS post_hour,
           regexp_extract(file_path, '^([0-9]{8})/', 1) AS folder
    FROM review_archive
    WHERE url IS NOT NULL AND isfinite(score) AND post_time BETWEEN -62135596800000 AND 253402300799999
)"""

# checked: all deliveries with their rejection reason, if any. deliveries: valid deliveries only.
DELIVERIES_CTE = r"""
decoded AS (
    SELECT *, try(decode(payload)) AS body_text FROM review_messages
),
bodies AS (
    SELECT *,
           CASE WHEN json_valid(body_text)
                 AND NOT regexp_matches(regexp_replace(body_text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]')
                THEN CASE WHEN json_type(body_text) = 'OBJECT' THEN body_text END END AS body
    FROM decoded
),
members AS (
    SELECT message_id, payload, body_text, body,
           make_timestamp(epoch_us(publish_time)) AS publish_time,
           make_timestamp(epoch_us(receive_time)) AS receive_time,
           CASE WHEN json_type(body, '$.url') = 'VARCHAR' THEN body ->> '$.url' END AS url,
           CASE WHEN json_type(body, '$.review') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.review' AS DOUBLE) END AS score,
           CASE WHEN json_type(body, '$.post_time') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.post_time' AS BIGINT) END AS post_time
    FROM bodies
),
checked AS (
    SELECT *,
           CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                WHEN body_text IS NULL THEN 'bad_utf8'
                WHEN body IS NULL THEN 'not_object'
                WHEN url IS NULL THEN 'bad_url'
                WHEN score IS NULL OR NOT isfinite(score) THEN 'bad_review'
                WHEN post_time IS NULL OR post_time NOT BETWEEN -62135596800000 AND 253402300799999
                THEN 'bad_post_time' END AS reason
    FROM members
),
deliveries AS (
    SELECT message_id, publish_time, receive_time, url, score, post_time,
           make_timestamp(post_time * 1000) AS posted,
           epoch_us(date_trunc('second', receive_time)) // 1000000 AS processing_time,
           time_bucket(INTERVAL 300 SECONDS, publish_time) AS stats_window,
           time_bucket(INTERVAL 900 SECONDS, publish_time) AS archive_window
    FROM checked
    WHERE reason IS NULL
)"""


def _string_at(path: str) -> str:
    return f"CASE WHEN json_type(entry, '$.{path}') = 'VARCHAR' THEN entry ->> '$.{path}' END"


def _timestamp_at(path: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)"
    return f"""CASE WHEN regexp_full_match(entry ->> '$.{path}', '{pattern}')
                THEN make_timestamp(epoch_us(try_cast(upper(entry ->> '$.{path}') AS TIMESTAMPTZ))) END"""


# logs: all log lines with their parsed fields; file_hour is null for files outside the hourly export.
# timed: log lines with a non-null category and entry time.
LOGS_CTE = rf"""
entries AS (
    SELECT *,
           CASE WHEN json_valid(raw_line) THEN CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line END END AS entry
    FROM log_lines
),
logs AS (
    SELECT line_id, file_path, raw_line, entry,
           try_strptime(regexp_extract(file_path, '^stdout/(\d{{4}}/\d\d/\d\d/\d\d)[^/]*\.json$', 1), '%Y/%m/%d/%H')
               AS file_hour,
           {_string_at('labels."k8s-pod/app_kubernetes_io/instance"')} AS category,
           {_string_at('labels."k8s-pod/pod-template-hash"')} AS release,
           {_string_at("insertId")} AS insert_id,
           {_string_at("timestamp")} AS time_text,
           {_string_at("severity")} AS severity,
           {_string_at("resource.labels.pod_name")} AS pod_name,
           coalesce({_string_at("textPayload")}, {_string_at("jsonPayload.message")}) AS message,
           {_timestamp_at("timestamp")} AS entry_time,
           {_timestamp_at("receiveTimestamp")} AS receive_time,
           CASE WHEN entry IS NULL THEN 'not_object'
                WHEN coalesce(json_type(entry, '$.labels'), 'NULL') = 'NULL' THEN 'no_labels'
                WHEN json_type(entry, '$.labels') <> 'OBJECT' THEN 'bad_labels'
                WHEN json_type(entry, '$.labels."k8s-pod/app_kubernetes_io/instance"') IS NULL THEN 'no_key'
                WHEN category IS NULL THEN 'no_value'
                ELSE 'ok' END AS reason,
           CASE WHEN reason = 'ok' THEN 'categorized'
                WHEN reason IN ('not_object', 'bad_labels') THEN 'parse_error'
                ELSE 'uncategorized' END AS status,
           coalesce(severity IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'), false) AS is_error
    FROM entries
),
timed AS (
    SELECT *, date_trunc('hour', entry_time) AS hour_start
    FROM logs
    WHERE category IS NOT NULL AND entry_time IS NOT NULL
)"""


def unnest_names(text: str) -> str:
    """Return a SQL expression that explodes a category list into one row per name."""
    return rf"unnest(regexp_extract_all({text}, '[^\pZ\x09-\x0d\x1c-\x1f\x{{85}}]+'))"


def unnest_words(text: str) -> str:
    """Return a SQL expression that explodes text into one row per word."""
    return f"unnest(regexp_extract_all({text}, '[A-Za-z'']+'))"


# listed: one row per name in each category list. registry: the distinct registered names.
REGISTRY_CTE = rf"""
listed AS (
    SELECT object_name, {unnest_names("list_text")} AS category FROM category_lists
),
registry AS (
    SELECT DISTINCT category FROM listed WHERE regexp_full_match(object_name, 'categories-all\.txt[^/]*')
)"""

# stored: valid score history rows, deduplicated by URL and hour.
STORED_SCORES_CTE = """
stored AS (
    SELECT url, num_reviews, avg_score, make_timestamp(epoch_us(hour_start)) AS date,
           count(*) OVER same_key AS versions,
           count(DISTINCT (num_reviews, avg_score)) OVER same_key > 1 AS conflicting
    FROM score_history
    WHERE url IS NOT NULL AND num_reviews >= 1 AND isfinite(avg_score)
    WINDOW same_key AS (PARTITION BY url, hour_start)
    QUALIFY row_number() OVER (same_key ORDER BY num_reviews DESC, avg_score DESC) = 1
)"""
