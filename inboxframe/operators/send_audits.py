"""Audit sends for missing approvals, failures and duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from inboxframe.distributed.checkpoints import checkpoint
from inboxframe.distributed.joins import lookup
from inboxframe.distributed.ordered import build_ordered_groups, previous_value
from inboxframe.distributed.timelines import with_next_event
from inboxframe.functions.sends import (
    is_accepted,
    is_approved,
    is_complete,
    is_sendable,
)

FOLLOW_UP_WINDOW = timedelta(hours=1)
DUPLICATE_SEND_WINDOW = timedelta(minutes=5)

_CONTENT_KEY = ["phone", "message"]
_REQUEST_COLUMNS = ["request_id", *_CONTENT_KEY, "user_approved", "requested_at"]


def with_receipt(send_requests: DataFrame, receipts: DataFrame, how: str) -> DataFrame:
    """Join requests to their receipts' ``http_status`` and ``completed_at``.

    Both sides are deduplicated by ``request_id`` before the join.
    """
    requests = send_requests.select(_REQUEST_COLUMNS)
    responses = receipts.select("request_id", "http_status", "completed_at")
    join_key = ["request_id"]
    return requests.dropDuplicates(join_key).join(
        responses.dropDuplicates(join_key), join_key, how
    )


def audit_approvals(send_requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return receipts that lack a valid, approved, prior request, with the reason in ``finding``."""
    finding = (
        when(col("requested_at").isNull(), "no_request")
        .when(~is_complete(), "invalid_request")
        .when(~is_approved(), "not_approved")
        .when(col("completed_at") < col("requested_at"), "before_request")
    )
    return (
        with_receipt(send_requests, receipts, "right")
        .select(
            "request_id",
            finding.alias("finding"),
            "phone",
            "http_status",
            "completed_at",
        )
        .dropna(subset="finding")
    )


def find_blocked_send_followups(
    send_requests: DataFrame, time_window: timedelta = FOLLOW_UP_WINDOW
) -> DataFrame:
    """Return each blocked request with its first follow-up approval within ``time_window``, if any.

    The approved request must have the same recipient and message text.
    """
    requests = send_requests.filter(is_complete()).select(_REQUEST_COLUMNS)
    blocked_with_approval = with_next_event(
        requests.filter(~is_approved()).distinct(),
        requests.filter(is_approved()),
        _CONTENT_KEY,
        ["requested_at"],
        approval=struct("requested_at", "request_id"),
    )
    is_within_window = col("approval.requested_at") <= col("requested_at") + lit(
        time_window
    )
    approval = when(is_within_window, col("approval"))
    return blocked_with_approval.select(
        "request_id",
        "phone",
        "requested_at",
        approval["request_id"].alias("approved_request_id"),
        approval["requested_at"].alias("approved_at"),
    )


def find_duplicate_sends(
    send_requests: DataFrame,
    receipts: DataFrame,
    time_window: timedelta = DUPLICATE_SEND_WINDOW,
) -> DataFrame:
    """Return accepted sends that repeat an accepted text and recipient within ``time_window``."""
    accepted = with_receipt(send_requests, receipts, "inner").filter(
        is_complete() & is_accepted()
    )
    accepted_sends = checkpoint(
        accepted.select("request_id", *_CONTENT_KEY, "completed_at")
    )
    return (
        build_ordered_groups(
            accepted_sends, _CONTENT_KEY, ["completed_at", "request_id"]
        )
        .add(
            previous_request_id=previous_value(col("request_id")),
            previous_completed_at=previous_value(col("completed_at")),
        )
        .rows.filter(
            col("completed_at") <= col("previous_completed_at") + lit(time_window)
        )
    )


def find_resend_candidates(send_requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return approved messages that the gateway rejected and that have no successful retry."""
    attempts = with_receipt(send_requests.filter(is_sendable()), receipts, "inner")
    attempts = checkpoint(attempts.drop("user_approved", "completed_at"))
    last_success = (
        attempts.filter(is_accepted())
        .groupBy(_CONTENT_KEY)
        .agg(F.max("requested_at").alias("accepted_at"))
    )
    is_unresolved = col("accepted_at").isNull() | (
        col("requested_at") > col("accepted_at")
    )
    return (
        lookup(attempts.filter(~is_accepted()), last_success, _CONTENT_KEY)
        .filter(is_unresolved)
        .groupBy(_CONTENT_KEY)
        .agg(
            F.max(struct("requested_at", "request_id", "http_status")).alias("latest"),
            count("*").alias("open_attempts"),
            F.min("requested_at").alias("first_requested_at"),
        )
        .select(
            "latest.request_id",
            *_CONTENT_KEY,
            "latest.http_status",
            "open_attempts",
            "first_requested_at",
        )
    )
