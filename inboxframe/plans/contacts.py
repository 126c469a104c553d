"""Jobs that resolve contact names and find data quality issues in the contacts table."""

from pyspark.sql import DataFrame, SparkSession

from inboxframe.operators import contacts as operators
from inboxframe.sources.inputs import read_inputs
from inboxframe.sources.message_log import read_messages


def contact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the display name of every phone number in the log."""
    return operators.resolve_contact_names(
        *read_inputs(spark, data_dir, "messages", "contacts")
    )


def contact_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers with multiple contact rows and count their unread messages."""
    return operators.find_contact_conflicts(
        *read_inputs(spark, data_dir, "contacts", "messages")
    )


def unknown_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List senders with no contact name and suggest one by matching on the canonical number."""
    return operators.find_unknown_senders(
        *read_inputs(spark, data_dir, "messages", "contacts")
    )


def split_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversations stored under multiple formats of the same phone number."""
    return operators.find_split_conversations(read_messages(spark, data_dir))


def contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group phone numbers linked by shared contact names and count unread messages per group."""
    return operators.group_linked_contacts(
        *read_inputs(spark, data_dir, "contacts", "messages")
    )
