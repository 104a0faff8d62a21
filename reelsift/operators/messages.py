"""Review-topic messages: screen payloads, check required keys, decode the seven fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.payloads import payload_text, verdict
from reelsift.schemas import REVIEW_FIELDS, REVIEW_MESSAGE
from reelsift.session import use_json_settings

# Keys the producer can be asked to require, in the order they are reported.
REQUIRED_KEYS = ["critic", "movie", "state", "date"]


def screen_payloads(msgs: DataFrame) -> DataFrame:
    """Add ``verdict``: ok, empty, malformed or not_object, from the value alone.

    A repeated key does not make an object malformed; the last value counts.
    """
    use_json_settings(msgs.sparkSession)
    return msgs.withColumn("verdict", verdict(F.col("value")))


def accepted(msgs: DataFrame) -> DataFrame:
    return screen_payloads(msgs).where(F.col("verdict") == "ok")


def quarantine(msgs: DataFrame) -> DataFrame:
    """Messages that are not ok, each kept with its verdict; one bad message costs only itself."""
    return (screen_payloads(msgs).where(F.col("verdict") != "ok")
            .select("partition", "offset", "timestamp", "value", "verdict"))


def validate_required_fields(ok_msgs: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Add ``valid`` and ``missing``: which required top-level keys are absent (null counts as present)."""
    fields = fields or REQUIRED_KEYS
    keys = F.json_object_keys(payload_text(F.col("value")))
    missing = F.filter(F.array(*[F.lit(f) for f in fields]),
                       lambda f: ~F.array_contains(keys, f))
    return ok_msgs.withColumn("missing", missing).withColumn("valid", F.size("missing") == 0)


def decode_reviews(ok_msgs: DataFrame) -> DataFrame:
    """Project ok messages onto the seven review fields as text.

    Missing keys and JSON null give NULL, numbers and booleans their JSON text, nested values their
    JSON text; other keys are dropped; a repeated key keeps its last value.
    """
    use_json_settings(ok_msgs.sparkSession)
    r = F.from_json(payload_text(F.col("value")), REVIEW_MESSAGE)
    return ok_msgs.withColumn("__r", r).select(
        *[c for c in ok_msgs.columns if c not in REVIEW_FIELDS],
        *[F.col("__r")[c].alias(c) for c in REVIEW_FIELDS])
