"""Explicit schemas for all job inputs and outputs. Schemas are never inferred from files."""

from pyspark.sql.types import StructType


def _schema(**column_types: str) -> StructType:
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


# One delivery from the review topic. publish_time is set by the broker, receive_time by the worker.
MESSAGE = _schema(
    message_id="long",
    payload="binary",
    publish_time="timestamp",
    receive_time="timestamp",
)

# post_time is set by the producer (epoch milliseconds), processing_time by the worker (epoch seconds).
REVIEW = _schema(url="string", score="double", post_time="long", processing_time="long")

ARCHIVED_REVIEW = _schema(
    file_path="string",
    url="string",
    score="double",
    post_time="long",
    processing_time="long",
)

DELIVERED_REVIEW = _schema(
    message_id="long",
    publish_time="timestamp",
    receive_time="timestamp",
    url="string",
    score="double",
    post_time="long",
)

REJECTED_MESSAGE = _schema(
    message_id="long",
    payload="binary",
    publish_time="timestamp",
    receive_time="timestamp",
    reason="string",
)

HOURLY_SCORES = _schema(
    url="string", num_reviews="long", avg_score="double", date="timestamp"
)

SCORE_HISTORY = _schema(
    url="string", num_reviews="long", avg_score="double", hour_start="timestamp"
)

WINDOW_STATS = _schema(
    window_start="timestamp",
    window_end="timestamp",
    url="string",
    num_reviews="long",
    score="double",
    first_date="timestamp",
    last_date="timestamp",
)

ON_TIME_STATS = _schema(
    window_start="timestamp",
    url="string",
    num_reviews="long",
    score="double",
    late_reviews="long",
)

REVIEW_SESSIONS = _schema(
    url="string",
    first_published="timestamp",
    last_published="timestamp",
    num_reviews="long",
    score="double",
)

SCORE_ALERTS = _schema(
    window_start="timestamp",
    url="string",
    num_reviews="long",
    score="double",
    baseline_score="double",
)

NUMBERED_LINE = _schema(line_id="long", file_path="string", raw_line="string")

REJECTED_LINE = _schema(
    job="string", file_path="string", reason="string", raw_line="string"
)

CATEGORY_LIST = _schema(object_name="string", list_text="string")

LOG_ENTRY = _schema(
    line_id="long",
    category="string",
    entry_time="timestamp",
    receive_time="timestamp",
    insert_id="string",
    severity="string",
    pod_name="string",
    message="string",
)

SERVICE_REGISTRY = _schema(
    category="string", is_new="boolean", first_hour="timestamp", last_hour="timestamp"
)

SERVICE_WINDOWS = _schema(
    window_start="timestamp", category="string", num_lines="long", num_errors="long"
)

DOCUMENT = _schema(doc_id="long", text="string", lang="string")

WORD_TOTALS = _schema(word="string", count="long", num_files="long")
