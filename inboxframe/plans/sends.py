"""Jobs for outgoing messages: the outbox, send outcomes, audits and gateway health."""

from pyspark.sql import DataFrame, SparkSession

from inboxframe.distributed.checkpoints import checkpoint
from inboxframe.operators import events, gateway, reports, send_audits, sends
from inboxframe.sources.inputs import read_inputs
from inboxframe.sources.outbox import enqueue, read_outbox
from inboxframe.sources.table_set import TableSet
from inboxframe.sources.tables import resolve_output_folder, read_table, write_table

REFUSED_REQUESTS = "refused_requests"


def write_outbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enqueue each approved request once in ``<output>/outbox`` and record refused requests."""
    requests = read_table(spark, data_dir, "send_requests")
    tables = TableSet(spark, resolve_output_folder(spark, output, "write_outbox"))
    tables.append_missing(
        REFUSED_REQUESTS, sends.refused_requests(requests), ["request_id"]
    )
    outbox_path = f"{tables.location}/outbox"
    enqueue(sends.build_outbox_entries(requests), outbox_path, tables)
    return read_outbox(spark, outbox_path)


def send_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile requests with receipts into one outcome per request."""
    outcomes = sends.send_outcomes(*_read_requests_and_receipts(spark, data_dir))
    return write_table(
        outcomes, resolve_output_folder(spark, output, "send_outcomes"), "send_outcomes"
    )


def render_send_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the response text for each send request: confirmation, refusal or error."""
    inputs = read_inputs(spark, data_dir, "send_requests", "receipts", "contacts")
    return reports.render_send_outcomes(*inputs)


def sent_content_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the gateway's sent events with message text and flag those where it is missing."""
    table_names = "gateway_events", "messages", "send_requests", "receipts"
    return events.match_sent_content(*read_inputs(spark, data_dir, *table_names))


def send_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the network delivery status of each successful send."""
    table_names = "send_requests", "receipts", "gateway_events"
    requests, receipts, gateway_events = read_inputs(spark, data_dir, *table_names)
    sent = checkpoint(sends.sent_messages(requests, receipts).drop("message"))
    return events.track_deliveries(sent, gateway_events)


def approval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts that have no valid, approved request preceding them."""
    return send_audits.audit_approvals(*_read_requests_and_receipts(spark, data_dir))


def blocked_send_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each blocked message was approved within one hour, and when."""
    return send_audits.find_blocked_send_followups(
        read_table(spark, data_dir, "send_requests")
    )


def double_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sends of the same text to the same recipient within five minutes."""
    return send_audits.find_duplicate_sends(
        *_read_requests_and_receipts(spark, data_dir)
    )


def resend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List approved messages that the gateway rejected and that have no successful retry."""
    return send_audits.find_resend_candidates(
        *_read_requests_and_receipts(spark, data_dir)
    )


def gateway_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly gateway metrics for acceptance, errors and response times."""
    return gateway.compute_gateway_health(*_read_requests_and_receipts(spark, data_dir))


def gateway_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive server errors and report when the gateway recovered."""
    return gateway.find_gateway_outages(read_table(spark, data_dir, "receipts"))


def _read_requests_and_receipts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "send_requests", "receipts")
