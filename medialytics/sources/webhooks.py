"""Parse and validate playback webhook JSON payloads into typed events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import first_match, holds
from medialytics.sources.strict_json import with_json_fields

PLAYBACK_START = "PlaybackStart"
PLAYBACK_PROGRESS = "PlaybackProgress"
PLAYBACK_STOP = "PlaybackStop"

# Maps each event column to its path in the payload and its required JSON type.
PAYLOAD_SCHEMA = {
    "event": ("Event", "string"),
    "user_id": ("UserId", "string"),
    "user_name": ("User.Name", "string"),
    "item_id": ("ItemId", "string"),
    "runtime_ticks": ("Item.RunTimeTicks", "integer"),
    "position_ticks": ("PlaybackInfo.PositionTicks", "integer"),
    "play_method": ("PlaybackInfo.PlayMethod", "string"),
    "client_ip": ("Session.RemoteEndPoint", "string"),
    "client": ("Session.Client", "string"),
    "device": ("Session.DeviceName", "string"),
}

# Columns that no rule depends on. They take a quarter of the parsing time, so callers choose which to include.
DETAIL_COLUMNS = ("user_name", "play_method", "client_ip", "client", "device")


def parse_webhooks(
    webhooks: DataFrame,
    details: Sequence[str] = DETAIL_COLUMNS,
    envelope: Sequence[str] = (),
) -> DataFrame:
    """Parse each delivery and record its first validation failure in ``error``. Redeliveries are not deduplicated.

    ``envelope`` lists the delivery columns to keep in addition to the ID, timestamp and payload.
    """
    schema = {
        name: field
        for name, field in PAYLOAD_SCHEMA.items()
        if name in details or name not in DETAIL_COLUMNS
    }
    parsed_df = with_json_fields(
        webhooks.select("event_id", "ts", *envelope, "payload"),
        F.col("payload"),
        schema,
    )
    error = first_match(
        {
            "malformed": ~F.col("is_object"),
            "missing_user": ~holds(F.col("user_id") != ""),
            "missing_item": ~holds(F.col("item_id") != ""),
            "unknown_event": ~holds(
                F.col("event").isin(PLAYBACK_START, PLAYBACK_PROGRESS, PLAYBACK_STOP)
            ),
        }
    )
    return parsed_df.withColumn("error", error).drop("is_object")


def get_valid_deliveries(
    webhooks: DataFrame, event_type: str | None = None, details: Sequence[str] = ()
) -> DataFrame:
    """Return the valid deliveries, optionally filtered by event type. Redeliveries are not deduplicated.

    Callers select their columns before deduplicating, so only those columns are shuffled.
    """
    if event_type:
        # Prefilter to skip parsing: a matching payload contains the event name literally or uses Unicode escapes.
        webhooks = webhooks.filter(
            F.col("payload").contains(event_type) | F.col("payload").contains("\\u")
        )
    valid_df = (
        parse_webhooks(webhooks, details)
        .filter(F.col("error").isNull())
        .drop("payload", "error")
    )
    return valid_df.filter(F.col("event") == event_type) if event_type else valid_df
