"""The review topic: a Kafka topic, ``kafka://servers/topic``, or a folder of Parquet files of deliveries."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell import schemas
from siftwell.sources.files import FILE_OPTIONS, file_reader, file_writer, glob_escape

_KAFKA = "kafka://"

# A Kafka message ID stores the partition in this many low bits and the offset in the remaining high bits.
_PARTITION_BITS = 16


def _kafka_options(topic: str, topic_option: str) -> dict[str, str]:
    servers, _, topic_name = topic.removeprefix(_KAFKA).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"{topic!r} is not of the form kafka://servers/topic")
    return {"kafka.bootstrap.servers": servers, topic_option: topic_name}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, using the micro-batch timestamp as ``receive_time``."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("publish_time"),
        F.current_timestamp().alias("receive_time"),
    )


def read_messages(spark: SparkSession, topic: str) -> DataFrame:
    """Read all messages currently retained in the topic."""
    if topic.startswith(_KAFKA):
        return from_kafka(
            spark.read.format("kafka")
            .options(**_kafka_options(topic, "subscribe"))
            .load()
        )
    return file_reader(spark).schema(schemas.MESSAGE).parquet(glob_escape(topic))


def stream_messages(
    spark: SparkSession, topic: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream the topic from the beginning. ``batch_limit`` caps the files or Kafka records per micro-batch."""
    if topic.startswith(_KAFKA):
        limit = {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
        reader = spark.readStream.options(
            **_kafka_options(topic, "subscribe"), **limit, startingOffsets="earliest"
        )
        return from_kafka(reader.format("kafka").load())
    limit = {"maxFilesPerTrigger": batch_limit} if batch_limit else {}
    return (
        spark.readStream.options(**FILE_OPTIONS, **limit)
        .schema(schemas.MESSAGE)
        .parquet(glob_escape(topic))
    )


def append_messages(messages: DataFrame, folder: str) -> None:
    """Append messages to a topic folder, preserving their IDs and timestamps."""
    file_writer(messages.select(*schemas.MESSAGE.names)).mode("append").parquet(folder)


def publish(payloads: DataFrame, topic: str) -> None:
    """Publish each ``payload`` as a new message."""
    if topic.startswith(_KAFKA):
        records = payloads.select(F.col("payload").alias("value"))
        records.write.format("kafka").options(**_kafka_options(topic, "topic")).save()
        return
    # IDs are unique within a run by construction; the random offset avoids collisions between runs.
    message_id = F.monotonically_increasing_id() + secrets.randbits(62)
    now = F.current_timestamp()
    append_messages(
        payloads.withColumns(
            {"message_id": message_id, "publish_time": now, "receive_time": now}
        ),
        topic,
    )
