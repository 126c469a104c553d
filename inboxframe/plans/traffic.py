"""Jobs that compute exact and sketch-based message volume metrics."""

from pyspark.sql import DataFrame, SparkSession

from inboxframe.operators import estimates, traffic
from inboxframe.sources.inputs import read_inputs
from inboxframe.sources.message_log import read_messages


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume and active conversations by day, by month and in total."""
    return traffic.traffic_rollup(read_messages(spark, data_dir))


def top_contacts_by_month(
    spark: SparkSession, data_dir: str, limit: int = traffic.DEFAULT_TOP_CONTACTS
) -> DataFrame:
    """Rank each month's top conversations by message count."""
    messages, contacts = read_inputs(spark, data_dir, "messages", "contacts")
    return traffic.top_contacts_by_month(messages, contacts, limit)


def segment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SMS segments by conversation, direction and month."""
    return traffic.segment_usage(read_messages(spark, data_dir))


def approx_active_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, weekly and 30-day active conversations for every day."""
    return estimates.estimate_active_conversations(read_messages(spark, data_dir))


def approx_read_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate read delay quantiles for incoming messages, by month and overall."""
    return estimates.estimate_read_delay_quantiles(read_messages(spark, data_dir))


def approx_heavy_senders(
    spark: SparkSession, data_dir: str, share: float = estimates.HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find heavy-hitter senders and their estimated message counts."""
    return estimates.find_heavy_hitters(read_messages(spark, data_dir), share)
