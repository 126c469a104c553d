"""Contact name resolution and consistency checks between the contacts and the message log."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    translate,
    trim,
    when,
)

from inboxframe.distributed.checkpoints import checkpoint
from inboxframe.distributed.components import connected_components
from inboxframe.distributed.joins import join_skewed_lookup, lookup
from inboxframe.functions.display import display_name
from inboxframe.functions.messages import (
    direction_counts,
    has_phone,
    is_incoming,
    is_unread_incoming,
)
from inboxframe.functions.phones import canonical_number


def with_all_contact_names(conversations: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``contact_name`` to rows unique by ``phone_number``, with one row per contact match."""
    # The conversations have no hot keys, so there is no need to sample for skew.
    names = _all_contact_names(contacts)
    empty_df = conversations.limit(0)
    return _named(
        join_skewed_lookup(conversations, names, ["phone_number"], like=empty_df)
    )


def with_contact_name(conversations: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``contact_name`` to rows unique by ``phone_number``: the minimum name, or the number."""
    return _named(
        conversations.join(_min_name_per_number(contacts), "phone_number", "left")
    )


def with_sender(
    messages: DataFrame, contacts: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add ``sender`` to messages, duplicating each message for every matching contact row."""
    joined = _named(
        join_skewed_lookup(
            messages, _all_contact_names(contacts), ["phone_number"], like
        )
    )
    return joined.withColumnRenamed("contact_name", "sender")


def with_requested_name(
    requests: DataFrame, contacts: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add one ``contact_name``, joining on the raw ``phone``. ``like`` is passed to ``lookup``."""
    names = _min_name_per_number(contacts).withColumnRenamed("phone_number", "phone")
    return _named(lookup(requests, names, ["phone"], like=like), "phone")


def resolve_contact_names(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the display name of every phone number in the log."""
    numbers = messages.filter(has_phone()).select("phone_number").distinct()
    return with_contact_name(numbers, contacts)


def find_contact_conflicts(contacts: DataFrame, messages: DataFrame) -> DataFrame:
    """Find numbers with multiple contact rows, which cause duplicates in the inbox and the feed."""
    conflicts = (
        contacts.filter(has_phone())
        .groupBy("phone_number")
        .agg(
            count("*").alias("contact_rows"),
            count_distinct("name").alias("distinct_names"),
            display_name(F.min("name"), col("phone_number")).alias("chosen_name"),
        )
        .filter(col("contact_rows") > 1)
    )
    return _with_unread_count(conflicts, messages)


def find_unknown_senders(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Find senders with no contact name, suggesting one if a contact's canonical number matches."""
    named_contacts = contacts.filter(has_phone() & col("name").isNotNull())
    canonical = canonical_number(col("phone_number")).alias("canonical_number")
    suggestions = named_contacts.groupBy(canonical).agg(
        F.min("name").alias("suggested_name")
    )
    last_incoming = F.max(when(is_incoming(), col("received_at")))
    senders = (
        messages.filter(has_phone())
        .groupBy("phone_number")
        .agg(*direction_counts(), last_incoming.alias("last_incoming_at"))
        .filter(col("incoming_count") > 0)
        .join(
            named_contacts.select("phone_number").distinct(),
            "phone_number",
            "left_anti",
        )
        .select("*", canonical)
    )
    return senders.join(suggestions, "canonical_number", "left").drop(
        "canonical_number"
    )


def find_split_conversations(messages: DataFrame) -> DataFrame:
    """Find stored numbers that share their canonical form with another stored number."""
    conversations = (
        messages.filter(has_phone())
        .groupBy("phone_number")
        .agg(*direction_counts(), F.max("received_at").alias("last_at"))
    )
    number_variants = checkpoint(
        conversations.withColumn(
            "canonical_number", canonical_number(col("phone_number"))
        )
    )
    duplicate_numbers = (
        number_variants.groupBy("canonical_number")
        .agg(count("*").alias("spellings"))
        .filter(col("spellings") > 1)
    )
    return lookup(
        number_variants, duplicate_numbers, ["canonical_number"], "inner"
    ).select(
        "phone_number", "canonical_number", "spellings", *conversations.columns[1:]
    )


def group_linked_contacts(contacts: DataFrame, messages: DataFrame) -> DataFrame:
    """Group numbers into connected components by shared name, and sum their unread counts.

    Names are trimmed and compared ignoring ASCII case. Each number gets an edge to the minimum
    number for each of its names, so the edge count is linear rather than quadratic in the numbers
    sharing a name. A group is identified by its minimum number.
    """
    normalized_name = translate(trim("name"), ascii_uppercase, ascii_lowercase).alias(
        "name"
    )
    contacts_with_phone = contacts.filter(has_phone())
    names = contacts_with_phone.select("phone_number", normalized_name).filter(
        col("name") != ""
    )
    min_numbers = names.groupBy("name").agg(F.min("phone_number").alias("b"))
    edges = lookup(names, min_numbers, ["name"], "inner").select(
        col("phone_number").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "phone_number")
    members = checkpoint(
        _with_unread_count(
            contacts_with_phone.select("phone_number").distinct(), messages
        )
        .join(components, "phone_number", "left")
        .withColumn("component", coalesce("component", "phone_number"))
    )
    groups = members.groupBy("component").agg(
        F.min("phone_number").alias("group_phone"),
        count("*").alias("group_size"),
        F.sum("unread_count").alias("group_unread"),
    )
    return lookup(members, groups, ["component"]).drop("component", "unread_count")


def _all_contact_names(contacts: DataFrame) -> DataFrame:
    return contacts.select("phone_number", col("name").alias("contact_name"))


def _min_name_per_number(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy("phone_number").agg(F.min("name").alias("contact_name"))


def _named(df: DataFrame, phone_col: str = "phone_number") -> DataFrame:
    return df.withColumn(
        "contact_name", display_name(col("contact_name"), col(phone_col))
    )


def _with_unread_count(numbers: DataFrame, messages: DataFrame) -> DataFrame:
    unread = messages.filter(is_unread_incoming()).groupBy("phone_number")
    counts = unread.agg(count("*").alias("unread_count"))
    return numbers.join(counts, "phone_number", "left").fillna({"unread_count": 0})
