"""Mine log templates from each service's messages.

Numbers, ids and stack traces are always treated as variable slots. Word slots are learned: if a service's messages
differ at only one position, and enough distinct words occur there, that position is a slot. Matching messages are
found by grouping on a hash of all the other tokens, which avoids pairwise comparison, and learning runs on
distinct shapes rather than on lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import with_columns_once
from siftwell.functions.shapes import PLACEHOLDER, constant_tokens, is_word, tokens
from siftwell.operators.joins import broadcast_if_small, join_lookup
from siftwell.operators.logs import CATEGORY_LABEL, classify
from siftwell.session import materialize

# A message's first word is usually its verb, so it becomes a slot only if this many other words match.
_MIN_FIRST_WORD_CONTEXT = 3


def _is_unit_suffix(pos: Column) -> Column:
    """Check whether the word at ``pos`` directly follows a variable, like ms in 12ms. Such words carry little signal."""
    return F.get("tokens", pos - 1).eqNullSafe("")


def _explode_token_positions(shapes: DataFrame) -> DataFrame:
    """Return one row per word or slot whose shape has enough other constant words, with its ``context`` hash."""
    hashes = F.transform("tokens", lambda token, pos: F.xxhash64(pos, token))
    hashed_shapes = with_columns_once(
        shapes,
        whole=F.aggregate(
            hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        ),
        num_words=F.size(
            F.filter(
                "tokens", lambda token, pos: is_word(token) & ~_is_unit_suffix(pos)
            )
        ),
    )
    token, pos = F.col("token"), F.col("place")
    num_context_words = F.col("num_words") - (token != "").cast("int")
    context_hash = F.col("whole").bitwiseXOR(F.xxhash64(pos, token))
    return (
        hashed_shapes.select(
            "shape_id",
            "service",
            "whole",
            "num_words",
            F.posexplode("tokens").alias("place", "token"),
        )
        .filter((token == "") | is_word(token))
        .filter(
            num_context_words >= F.when(pos == 0, _MIN_FIRST_WORD_CONTEXT).otherwise(1)
        )
        .select(
            "shape_id",
            "place",
            "token",
            F.xxhash64("service", pos, context_hash).alias("context"),
        )
    )


def _mask_variable_words(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Mask words that vary within their context or match another shape's slot, and list their positions in ``slots``."""
    positions = _explode_token_positions(shapes)
    variable_contexts = (
        positions.groupBy("context")
        .agg(
            (
                (F.count_distinct("token") >= min_variants)
                | F.bool_or(F.col("token") == "")
            ).alias("varies")
        )
        .filter("varies")
    )
    variable_positions = join_lookup(
        positions.filter(F.col("token") != ""), variable_contexts, "context"
    )
    slots = variable_positions.groupBy("shape_id").agg(
        F.collect_list("place").alias("slots")
    )
    masked_tokens = F.transform(
        "tokens",
        lambda token, pos: F.when(F.array_contains("slots", pos), "").otherwise(token),
    )
    return shapes.join(slots, "shape_id", "left").withColumn("tokens", masked_tokens)


def _hash_parts(*parts: Column | str) -> Column:
    return F.md5(F.to_json(F.struct(*parts)))


def assign_templates(
    lines: DataFrame, min_variants: int = 3, label: str = CATEGORY_LABEL
) -> DataFrame:
    """Assign every line its service's ``template`` and the ``slot_values`` needed to reconstruct the message.

    Slots are written ``<*>`` and their values are a JSON array. A word slot can depend on those found earlier, so
    learning iterates until a pass finds no new slots. Lines without a category are mined as a separate service. A
    non-JSON line uses its raw text as the message, and an entry without a message gets the empty template.
    """
    entries = classify(lines, "message", label=label)
    text = F.when(F.col("reason") == "not_object", F.col("raw_line")).otherwise(
        F.coalesce("message", F.lit(""))
    )
    messages = entries.select("line_id", "category", text.alias("message"))
    shape = constant_tokens("message").alias("tokens")
    messages = materialize(
        messages.withColumn("shape_id", _hash_parts("category", shape))
    )

    examples = messages.groupBy("shape_id", "category").agg(
        F.any_value("message").alias("message")
    )
    shapes = materialize(
        examples.select("shape_id", _hash_parts("category").alias("service"), shape)
    )
    while (
        (masked_shapes := materialize(_mask_variable_words(shapes, min_variants)))
        .dropna(subset="slots")
        .count()
    ):
        shapes = masked_shapes.drop("slots")

    template_tokens = F.transform(
        "tokens", lambda token: F.when(token == "", PLACEHOLDER).otherwise(token)
    )
    slots = F.array_compact(
        F.transform("tokens", lambda token, pos: F.when(token == "", pos))
    )
    templates = shapes.select(
        "shape_id",
        "service",
        F.array_join(template_tokens, "").alias("template"),
        slots.alias("slots"),
    )
    templates = templates.withColumn("template_id", _hash_parts("service", "template"))
    assigned = messages.join(broadcast_if_small(templates), "shape_id")
    return with_columns_once(assigned, tokens=tokens("message")).select(
        "line_id",
        "category",
        "template_id",
        "template",
        F.to_json(F.transform("slots", lambda pos: F.get("tokens", pos))).alias(
            "slot_values"
        ),
    )
