"""Transform send requests and gateway receipts into message log rows.

In both tables, rows with the same ``request_id`` are duplicates and are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    is_variant_null,
    lit,
    when,
)

from inboxframe.functions.messages import OUTGOING, UNKNOWN_ID, new_log_row
from inboxframe.functions.sends import (
    gateway_payload,
    is_accepted,
    is_sendable,
    rejection_reason,
)
from inboxframe.functions.strict_json import as_string, extract_raw_member, with_json

# Error messages for failed sends.
GATEWAY_ERROR = "Gateway error: %s %s"
INVALID_RESPONSE = "Invalid gateway response"


def build_outbox_entries(send_requests: DataFrame) -> DataFrame:
    """Return ``request_id`` and gateway ``payload`` per sendable request. Supports streaming."""
    payload = gateway_payload(col("phone"), col("message")).alias("payload")
    sendable = send_requests.filter(is_sendable()).dropDuplicates(["request_id"])
    return sendable.select("request_id", payload)


def refused_requests(send_requests: DataFrame) -> DataFrame:
    """Return requests that must not be sent to the gateway, with a rejection ``reason``."""
    rejected = send_requests.withColumn("reason", rejection_reason()).dropna(
        subset="reason"
    )
    return rejected.dropDuplicates(["request_id"])


def parse_receipt_results(receipts: DataFrame) -> DataFrame:
    """Parse each receipt into ``completed_at`` and either a ``message_id`` or an ``error``.

    A send succeeded if it has a success status and its body is valid, non-null JSON. Supports
    streaming.
    """
    status_text = coalesce("status_text", lit(""))
    error = when(
        ~is_accepted(), format_string(GATEWAY_ERROR, "http_status", status_text)
    ).when(col("json_kind").isin("invalid", "null"), INVALID_RESPONSE)
    return with_json(receipts, when(is_accepted(), col("body")), ["id"]).select(
        "request_id",
        when(error.isNull(), _receipt_id()).alias("message_id"),
        error.alias("error"),
        "completed_at",
    )


def decode_receipts(receipts: DataFrame) -> DataFrame:
    """Deduplicate the output of ``parse_receipt_results`` by ``request_id``.

    Response bodies are parsed before deduplication, so they are never shuffled.
    """
    return parse_receipt_results(receipts).dropDuplicates(["request_id"])


def send_outcomes(send_requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return one ``outcome`` per request: invalid, blocked, pending, failed or sent."""
    requests = send_requests.select(
        "request_id", "phone", "message", "user_approved"
    ).distinct()
    gateway_outcome = (
        when(col("completed_at").isNull(), "pending")
        .when(col("error").isNotNull(), "failed")
        .otherwise("sent")
    )
    receipt_columns = ("message_id", "error", "completed_at")
    return requests.join(decode_receipts(receipts), "request_id", "left").select(
        "request_id",
        "phone",
        "message",
        coalesce(rejection_reason(), gateway_outcome).alias("outcome"),
        *(when(is_sendable(), col(name)).alias(name) for name in receipt_columns),
    )


def get_sendable_texts(send_requests: DataFrame) -> DataFrame:
    """Return distinct ``request_id``, ``phone`` and ``message`` rows for sendable requests."""
    requests = send_requests.filter(is_sendable()).select(
        "request_id", "phone", "message"
    )
    return requests.distinct()


def recorded_sends(sendable_texts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return ``request_id`` and a log row for each successful send from ``get_sendable_texts``.

    ``receipts`` may be a streaming DataFrame, in which case the state store holds only request IDs.
    """
    return (
        decode_receipts(receipts)
        .filter(col("error").isNull())
        .join(sendable_texts, "request_id")
        .select(
            "request_id", *new_log_row(OUTGOING, phone="phone", time="completed_at")
        )
    )


def sent_messages(send_requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return ``request_id`` and a log row for each successful send."""
    return recorded_sends(get_sendable_texts(send_requests), receipts)


def _receipt_id() -> Column:
    """Extract the body's ``id``: strings as is, other values as JSON in the original key order."""
    id_field = col("json.id")
    raw_json_id = when(
        id_field.isNotNull() & ~is_variant_null(id_field),
        extract_raw_member(col("body"), "id"),
    )
    return coalesce(as_string(id_field), raw_json_id, lit(UNKNOWN_ID))
