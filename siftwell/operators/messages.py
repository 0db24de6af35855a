"""Parse message payloads into reviews and serialize them back. Parsing supports both batch and streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell import schemas
from siftwell.functions.columns import is_finite, with_columns_once
from siftwell.functions.json import integer_at, number_at, string_at, with_json_object
from siftwell.functions.times import HOUR, is_epoch_millis, period_start

# Fast path for the standard producer payload: these three fields in this order, with no escapes and plain numbers.
# Substring extraction costs less than half as much as JSON parsing, which is the fallback for all other payloads.
_STANDARD_PAYLOAD_PATTERN = r'\A\{"url": ?"[^"\\\x00-\x1f]*+", ?"review": ?\d(?:\.\d{1,9})?, ?"post_time": ?[1-9]\d{0,14}\}\z'


def _with_payload_fields(decoded: DataFrame) -> DataFrame:
    """Add ``is_object`` and the three fields of the JSON in ``text``, each null unless it has the expected type."""
    is_standard = F.col("usual")
    url = F.substring_index(F.substring_index("text", '"', 4), '"', -1)
    score = F.substring_index(F.substring_index("text", ":", -2), ",", 1).cast("double")
    post_time = F.substring_index(F.substring_index("text", ":", -1), "}", 1).cast(
        "bigint"
    )
    flagged = with_columns_once(
        decoded, usual=F.col("text").rlike(_STANDARD_PAYLOAD_PATTERN)
    )
    return with_columns_once(
        with_json_object(flagged, F.when(~is_standard, F.col("text")), "body"),
        is_object=is_standard | F.col("body").isNotNull(),
        url=F.when(is_standard, url).otherwise(string_at("body", "url")),
        score=F.when(is_standard, score).otherwise(number_at("body", "review")),
        post_time=F.when(is_standard, post_time).otherwise(
            integer_at("body", "post_time")
        ),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the payload's ``url``, ``score`` and ``post_time``, and ``reason``: the first validation failure, or null."""
    decoded = with_columns_once(
        messages, text=F.try_validate_utf8(F.col("payload").cast("string"))
    )
    reason = (
        F.when(F.col("payload").isNull() | (F.length("payload") == 0), "empty")
        .when(F.col("text").isNull(), "bad_utf8")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("url").isNull(), "bad_url")
        .when(F.col("score").isNull() | ~is_finite("score"), "bad_review")
        .when(
            F.col("post_time").isNull() | ~is_epoch_millis(F.col("post_time")),
            "bad_post_time",
        )
    )
    return _with_payload_fields(decoded).select(
        *messages.columns, "url", "score", "post_time", reason.alias("reason")
    )


def parse_reviews(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return one typed review per valid delivery. Invalid ones are skipped, or fail the job if ``strict``."""
    is_valid = F.col("reason").isNull()
    if strict:
        error_message = F.format_string(
            "message %s is invalid: %s", "message_id", "reason"
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    return (
        validate_messages(messages)
        .filter(is_valid)
        .select(
            *schemas.DELIVERED_REVIEW.names,
            F.unix_seconds("receive_time").alias("processing_time"),
        )
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the deliveries that ``parse_reviews`` skips, with their original bytes and the rejection reason."""
    return (
        validate_messages(messages)
        .filter(F.col("reason").isNotNull())
        .select(*schemas.REJECTED_MESSAGE.names)
    )


def encode_reviews(reviews: DataFrame) -> DataFrame:
    """Serialize reviews to ``payload`` bytes in the format that producers send."""
    body = F.struct("url", F.col("score").alias("review"), "post_time")
    return reviews.select(F.to_json(body).cast("binary").alias("payload"))


def reconcile_clocks(deliveries: DataFrame) -> DataFrame:
    """Return the URLs and hours whose reviews differ when bucketed by publish time versus post time.

    Streaming metrics use publish time and batch metrics use post time. ``moved_in`` counts reviews
    published in the hour but posted in another, ``moved_out`` the reverse.
    """
    publish_hour = period_start("publish_time", HOUR)
    post_hour = period_start(F.timestamp_millis("post_time"), HOUR)
    exploded = deliveries.select(
        "url",
        (publish_hour != post_hour).alias("moved"),
        F.posexplode(F.array(publish_hour, post_hour)).alias("clock", "hour_start"),
    )
    is_publish_hour = F.col("clock") == 0
    return (
        exploded.groupBy("url", "hour_start")
        .agg(
            F.count_if(is_publish_hour).alias("published"),
            F.count_if(~is_publish_hour).alias("posted"),
            F.count_if(is_publish_hour & F.col("moved")).alias("moved_in"),
            F.count_if(~is_publish_hour & F.col("moved")).alias("moved_out"),
        )
        .filter(F.col("moved_in") + F.col("moved_out") > 0)
    )


def repeat_rates(deliveries: DataFrame) -> DataFrame:
    """Count duplicate deliveries by cause, grouped by the hour in which each review was first published.

    ``redelivered`` duplicates repeat a message id and come from the broker; ``resent`` ones come from a producer.
    """
    review_key = ["url", "score", "post_time"]
    first_published = F.min("publish_time").alias("publish_time")
    return (
        deliveries.groupBy(*review_key)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("message_id").alias("messages"),
            first_published,
        )
        .groupBy(period_start("publish_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("num_reviews"),
            F.sum(F.col("copies") - F.col("messages")).alias("redelivered"),
            F.sum(F.col("messages") - 1).alias("resent"),
            (1 - F.count("*") / F.sum("copies")).alias("surplus_share"),
        )
    )


def delay_quantiles(deliveries: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute hourly quantiles of post-to-publish and publish-to-receive latency, in milliseconds.

    The quantiles come from mergeable sketches, with a rank error of about ``1 / accuracy``.
    """
    publish_ms = F.unix_millis("publish_time")
    stage_latencies = F.create_map(
        F.lit("publish"),
        publish_ms - F.col("post_time"),
        F.lit("receive"),
        F.unix_millis("receive_time") - publish_ms,
    )
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return (
        deliveries.select(
            "publish_time", F.explode(stage_latencies).alias("stage", "ms")
        )
        .groupBy("stage", period_start("publish_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("num_reviews"),
            F.percentile_approx("ms", list(percentiles.values()), accuracy).alias(
                "quantiles"
            ),
            F.max("ms").alias("max_ms"),
        )
        .select(
            "stage",
            "hour_start",
            "num_reviews",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(percentiles)
            ),
            "max_ms",
        )
    )
