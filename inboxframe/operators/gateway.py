"""Gateway health metrics and outage detection, derived from receipts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, when

from inboxframe.distributed.checkpoints import checkpoint
from inboxframe.distributed.ordered import (
    ascending,
    reverse_running_min,
    running_count,
    sort_with_position,
)
from inboxframe.distributed.ranking import exact_quantiles
from inboxframe.functions.sends import is_accepted, is_sendable, is_server_error
from inboxframe.functions.times import hour_start, seconds_between
from inboxframe.operators.send_audits import with_receipt

MIN_OUTAGE_FAILURES = 3
RESPONSE_QUANTILES = {"median_seconds": Fraction(1, 2), "p95_seconds": Fraction(19, 20)}


def compute_gateway_health(send_requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute hourly outcome counts and exact latency quantiles for sendable requests."""
    requests = checkpoint(
        with_receipt(send_requests.filter(is_sendable()), receipts, "left").select(
            hour_start(col("requested_at")).alias("hour_start"),
            "http_status",
            seconds_between(col("requested_at"), col("completed_at")).alias("seconds"),
        )
    )
    counts = requests.groupBy("hour_start").agg(
        count("*").alias("requests"),
        count_if(is_accepted()).alias("accepted"),
        count_if(is_server_error()).alias("server_errors"),
        count_if(~is_accepted() & ~is_server_error()).alias("other_errors"),
        count_if(col("http_status").isNull()).alias("unanswered"),
    )
    valid_latencies = requests.filter(col("seconds") >= 0)
    quantiles = exact_quantiles(
        valid_latencies, ["hour_start"], "seconds", RESPONSE_QUANTILES
    )
    return counts.join(quantiles.drop("value_count"), "hour_start", "left")


def find_gateway_outages(
    receipts: DataFrame, min_failures: int = MIN_OUTAGE_FAILURES
) -> DataFrame:
    """Find runs of consecutive server errors, each with the time of the first success after it.

    The running count of all other receipts is constant within a run, so it is the grouping key.
    """
    responses = receipts.select("request_id", "http_status", "completed_at").distinct()
    timeline = sort_with_position(
        responses, ascending(["completed_at", "request_id"])
    ).add(
        run=running_count(~is_server_error()),
        next_success=reverse_running_min(when(is_accepted(), col("completed_at"))),
    )
    return (
        timeline.rows.filter(is_server_error())
        .groupBy("run")
        .agg(
            min_by("request_id", "position").alias("first_request_id"),
            F.min("completed_at").alias("started_at"),
            F.max("completed_at").alias("ended_at"),
            count("*").alias("failures"),
            F.min("next_success").alias("recovered_at"),
        )
        .filter(col("failures") >= min_failures)
        .drop("run")
    )
