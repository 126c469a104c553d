"""Erasure of all rows related to given people, matching phone numbers in canonical form."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.concurrency import run_concurrently
from inboxframe.distributed.joins import join_salted, filter_by_keys
from inboxframe.functions.phones import canonical_number

# Where each table stores phone numbers: a dedicated column, or the text of an (id, text) pair.
NUMBER_COLUMNS = {
    "messages": "phone_number",
    "contacts": "phone_number",
    "send_requests": "phone",
    "read_requests": "phone",
    "thread_requests": "phone",
    "sender_labels": "phone_number",
}
TEXT_COLUMNS = {
    "receipts": ("request_id", "body"),
    "tool_calls": ("call_id", "arguments"),
    "call_receipts": ("call_id", "body"),
    "gateway_events": ("event_id", "payload"),
}

_TARGET_COLUMN = "_erased_number"


def erasure_targets(
    contacts: DataFrame, names: Sequence[str], phones: Sequence[str]
) -> DataFrame:
    """Return the canonical numbers of ``phones`` and of contacts exactly matching ``names``."""
    contact_numbers = contacts.filter(col("name").isin(list(names))).select(
        "phone_number"
    )
    requested_numbers = explode(lit(list(phones)).cast("array<string>"))
    numbers = contact_numbers.union(
        contacts.sparkSession.range(1, numPartitions=1).select(requested_numbers)
    )
    targets = numbers.select(
        canonical_number(col("phone_number")).alias(_TARGET_COLUMN)
    )
    return materialize(
        targets.filter(col(_TARGET_COLUMN) != "").distinct(), "erasure-targets"
    )


def erase_people(
    tables: dict[str, DataFrame], names: Sequence[str], phones: Sequence[str]
) -> dict[str, DataFrame]:
    """Return all input tables without the rows that reference the people by name or phone number.

    A text column matches if the number appears between any two double quotes, which also covers
    truncated or malformed JSON. Erasure cascades from requests and calls to their receipts.
    Only ids are shuffled, unless the target set is too large to broadcast.
    """
    targets = erasure_targets(tables["contacts"], names, phones)

    def find_text_matches(table_name: str) -> DataFrame:
        id_col, text_col = TEXT_COLUMNS[table_name]
        quoted = explode(regexp_extract_all(text_col, lit('"([^"]++)(?=")'))).alias(
            "quoted"
        )
        return _find_matching_ids(
            tables[table_name].select(id_col, quoted), "quoted", targets
        )

    def find_ids_to_erase(table_name: str) -> DataFrame:
        ids = find_text_matches(table_name)
        if table_name == "receipts":
            requests = tables["send_requests"].select("request_id", "phone")
            ids = ids.union(_find_matching_ids(requests, "phone", targets))
        if table_name == "call_receipts":
            ids = ids.union(find_text_matches("tool_calls"))
        return materialize(ids.distinct(), "erased-ids")

    def erase_from_table(table_name: str) -> DataFrame:
        df = tables[table_name]
        if table_name in TEXT_COLUMNS:
            return join_salted(
                df,
                find_ids_to_erase(table_name),
                TEXT_COLUMNS[table_name][:1],
                "left_anti",
            )
        if table_name == "contacts":
            df = df.filter(~col("name").isin(list(names)).eqNullSafe(True))
        df = df.withColumn(
            _TARGET_COLUMN, canonical_number(col(NUMBER_COLUMNS[table_name]))
        )
        return join_salted(df, targets, [_TARGET_COLUMN], "left_anti").drop(
            _TARGET_COLUMN
        )

    return dict(
        zip(tables, run_concurrently(targets.sparkSession, erase_from_table, tables))
    )


def _find_matching_ids(df: DataFrame, phone_col: str, targets: DataFrame) -> DataFrame:
    canonical = df.withColumn(_TARGET_COLUMN, canonical_number(col(phone_col))).drop(
        phone_col
    )
    return filter_by_keys(canonical, targets).drop(_TARGET_COLUMN)
