"""Stateful matching of send requests with receipts, regardless of arrival order."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from inboxframe.functions.messages import OUTGOING, new_log_row
from inboxframe.functions.sends import is_sendable
from inboxframe.functions.times import epoch_micros, from_epoch_micros
from inboxframe.operators.sends import parse_receipt_results
from inboxframe.streaming.state import (
    StatefulStep,
    Summary,
    build_aggregation_step,
    max_field,
    combine_steps,
)

_MATCH_FIELDS = ("phone", "message", "message_id", "completed_at")


def matched_sends(
    send_requests: DataFrame, receipts: DataFrame, recorded: DataFrame | None = None
) -> DataFrame:
    """Return the output of ``build_send_matching_step`` as a standalone stream."""
    return combine_steps(
        {"sent": build_send_matching_step(send_requests, receipts, recorded)}
    ).select("sent.*")


def build_send_matching_step(
    send_requests: DataFrame, receipts: DataFrame, recorded: DataFrame | None = None
) -> StatefulStep:
    """Build a step that emits the ``request_id`` and log row of each successful send exactly once.

    Message text stays in the state only while its request awaits a receipt. Once a request is
    recorded, blocked or rejected, only its ID is retained, so that late duplicates are ignored.
    IDs in the ``recorded`` stream are treated as already settled.
    """
    payload_columns = (
        when(is_sendable(), col(name)).alias(name) for name in ("phone", "message")
    )
    requests = send_requests.select(
        "request_id", *payload_columns, (~is_sendable()).alias("is_settled")
    )
    receipt_results = parse_receipt_results(receipts).select(
        "request_id",
        "message_id",
        epoch_micros(col("completed_at")).alias("completed_at"),
        isnotnull("error").alias("is_settled"),
    )
    events = requests.unionByName(receipt_results, allowMissingColumns=True)
    if recorded is not None:
        settled_requests = recorded.select("request_id", lit(True).alias("is_settled"))
        events = events.unionByName(settled_requests, allowMissingColumns=True)
    fields = {name: max_field(col(name)) for name in (*_MATCH_FIELDS, "is_settled")}
    step = build_aggregation_step(
        events,
        ["request_id"],
        fields,
        trim=_clear_fields_if_settled,
        forget=_settle_if_matched,
    )
    log_row = struct(
        "request_id", *new_log_row(OUTGOING, phone="phone", time="completed_at")
    )
    log_row = log_row.withField("received_at", from_epoch_micros(col("completed_at")))
    return replace(
        step, result=when(isnotnull("message") & isnotnull("message_id"), log_row)
    )


def _clear_fields_if_settled(summary: Summary) -> None:
    if summary["is_settled"]:
        summary.update(dict.fromkeys(_MATCH_FIELDS))


def _settle_if_matched(summary: Summary) -> None:
    summary["is_settled"] |= None not in (summary["message"], summary["message_id"])
    _clear_fields_if_settled(summary)
