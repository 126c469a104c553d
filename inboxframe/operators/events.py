"""Parsing and reconciliation of gateway events for received and sent messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    struct,
    substring_index,
    when,
)

from inboxframe.distributed.joins import lookup, filter_non_null_keys
from inboxframe.functions.messages import (
    INCOMING,
    MESSAGE_KEY,
    OUTGOING,
    has_gateway_id,
    is_outgoing,
    new_log_row,
)
from inboxframe.functions.sends import is_accepted
from inboxframe.functions.strict_json import as_string, with_json
from inboxframe.functions.times import seconds_between

# Event types, and the mapping from column names to payload fields.
RECEIVED_EVENT = "sms:received"
SENT_EVENT = "sms:sent"
DELIVERED_EVENT = "sms:delivered"
FAILED_EVENT = "sms:failed"
PAYLOAD_FIELDS = {
    "message_id": "messageId",
    "phone_number": "phoneNumber",
    "message": "message",
    "reason": "reason",
}


def parse_received_events(events: DataFrame) -> DataFrame:
    """Parse incoming message events, keeping the raw ``payload`` only for invalid ones.

    ``is_usable`` is true if the payload has a message id and a sender. Supports streaming input.
    """
    parsed = _parse_events(events, [RECEIVED_EVENT], [*MESSAGE_KEY, "message"])
    is_usable = col("message_id").isNotNull() & col("phone_number").isNotNull()
    return parsed.select(
        "event_id",
        "occurred_at",
        "arrived_at",
        *MESSAGE_KEY,
        "message",
        is_usable.alias("is_usable"),
        when(~is_usable, col("payload")).alias("payload"),
    )


def filter_invalid_events(received_events: DataFrame) -> DataFrame:
    """Return the invalid rows from ``parse_received_events``, deduplicated for quarantine."""
    invalid_events = received_events.filter(~col("is_usable"))
    return invalid_events.select(
        "event_id", "occurred_at", "arrived_at", "payload"
    ).distinct()


def find_unlogged_messages(
    received_events: DataFrame, logged_keys: DataFrame
) -> DataFrame:
    """Build log rows for parsed events not in ``logged_keys``, using the first event per key."""
    first_events = (
        received_events.filter("is_usable")
        .groupBy(MESSAGE_KEY)
        .agg(min_by(struct("message", "occurred_at"), "event_id").alias("first"))
        .select(*MESSAGE_KEY, "first.*")
    )
    return first_events.join(logged_keys.distinct(), MESSAGE_KEY, "left_anti").select(
        new_log_row(INCOMING, phone="phone_number", time="occurred_at")
    )


def find_unlogged_replies(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Build log rows with null text for sent events that have no outgoing message in the log."""
    sent_events = (
        filter_non_null_keys(
            _parse_events(events, [SENT_EVENT], MESSAGE_KEY), MESSAGE_KEY
        )
        .groupBy(MESSAGE_KEY)
        .agg(F.min("occurred_at").alias("occurred_at"))
    )
    logged_keys = messages.filter(is_outgoing()).select(MESSAGE_KEY).distinct()
    return (
        sent_events.join(logged_keys, MESSAGE_KEY, "left_anti")
        .withColumn("message", lit(None).cast("string"))
        .select(new_log_row(OUTGOING, phone="phone_number", time="occurred_at"))
    )


def match_sent_content(
    events: DataFrame,
    messages: DataFrame,
    send_requests: DataFrame,
    receipts: DataFrame,
) -> DataFrame:
    """Enrich sent events with the message text and its ``origin``: log, request or missing."""
    sent_events = (
        _parse_events(events, [SENT_EVENT], ["message_id"])
        .dropna(subset="message_id")
        .groupBy("message_id")
        .agg(F.min("occurred_at").alias("sent_at"))
    )
    receipt_ids = with_json(receipts.filter(is_accepted()), col("body"), ["id"]).select(
        "request_id", as_string(col("json.id")).alias("message_id")
    )
    requests = send_requests.select("request_id", "message").dropDuplicates(
        ["request_id"]
    )
    accepted_requests = requests.join(
        receipt_ids.dropDuplicates(["request_id"]), "request_id"
    )
    origin = (
        when(col("logged").isNotNull(), "log")
        .when(col("requested").isNotNull(), "request")
        .otherwise("missing")
    )
    return (
        sent_events.join(
            _text_by_id(messages.filter(is_outgoing()), "logged"), "message_id", "left"
        )
        .join(_text_by_id(accepted_requests, "requested"), "message_id", "left")
        .select(
            "message_id",
            "sent_at",
            coalesce("logged", "requested").alias("message"),
            origin.alias("origin"),
        )
    )


def parse_delivery_reports(events: DataFrame) -> DataFrame:
    """Return one row per sent, delivered or failed event, as input to ``delivery_aggregates``."""
    event_type = col("event_type")
    occurred_at = col("occurred_at")
    status_struct = struct(
        "occurred_at",
        "event_id",
        substring_index(event_type, ":", -1).alias("state"),
        when(event_type == FAILED_EVENT, col("reason")).alias("reason"),
    )
    return (
        _parse_events(
            events,
            [SENT_EVENT, DELIVERED_EVENT, FAILED_EVENT],
            ["message_id", "reason"],
        )
        .dropna(subset="message_id")
        .select(
            "message_id",
            status_struct.alias("deciding"),
            when(event_type == SENT_EVENT, occurred_at).alias("sent_at"),
            when(event_type == DELIVERED_EVENT, occurred_at).alias("delivered_at"),
        )
    )


def delivery_aggregates() -> dict[str, Column]:
    """Return idempotent, order-independent aggregates that merge a message's delivery reports."""
    return {
        "deciding": F.max("deciding"),
        "sent_at": F.min("sent_at"),
        "delivered_at": F.min("delivered_at"),
    }


def resolve_delivery_status(aggregated_reports: DataFrame) -> DataFrame:
    """Flatten aggregated delivery reports into the latest ``state`` of each message."""
    return aggregated_reports.select(
        "message_id",
        "deciding.state",
        col("deciding.occurred_at").alias("state_at"),
        "deciding.reason",
        "sent_at",
        "delivered_at",
    )


def track_deliveries(sent_messages: DataFrame, events: DataFrame) -> DataFrame:
    """Return the delivery status of each row of ``sent_messages``, from its latest gateway event.

    An accepted send can still fail in transit. ``state`` is ``sent``, ``delivered`` or ``failed``,
    ``unreported`` if there is no event, or ``untraceable`` if its receipt had no message id.
    """
    aggregates = (expr.alias(name) for name, expr in delivery_aggregates().items())
    reports = (
        parse_delivery_reports(events)
        .filter(has_gateway_id())
        .groupBy("message_id")
        .agg(*aggregates)
    )
    fallback_state = when(has_gateway_id(), "unreported").otherwise("untraceable")
    return lookup(
        sent_messages, resolve_delivery_status(reports), ["message_id"]
    ).select(
        "request_id",
        "phone_number",
        "message_id",
        coalesce("state", fallback_state).alias("state"),
        "reason",
        seconds_between(col("received_at"), col("delivered_at")).alias(
            "delivery_seconds"
        ),
    )


def _parse_events(
    events: DataFrame, event_types: list[str], columns: list[str]
) -> DataFrame:
    """Filter events by type and extract payload fields as columns. Non-strings become null."""
    fields = {column: PAYLOAD_FIELDS[column] for column in columns}
    filtered = events.filter(col("event_type").isin(event_types))
    return with_json(filtered, col("payload"), list(fields.values())).withColumns(
        {column: as_string(col("json")[field]) for column, field in fields.items()}
    )


def _text_by_id(df: DataFrame, output_col: str) -> DataFrame:
    return (
        df.filter(has_gateway_id())
        .groupBy("message_id")
        .agg(F.max("message").alias(output_col))
    )
