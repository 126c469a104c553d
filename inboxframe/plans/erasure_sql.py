"""DuckDB reference query for the example contact's erasure report."""

from inboxframe.plans import examples
from inboxframe.plans.shared_sql import canonical_number


def is_target(phone: str) -> str:
    """Return a SQL predicate that matches phone numbers targeted for erasure."""
    return f"({canonical_number(phone)}) IN (FROM targets)"


def contains_quoted_target(text: str) -> str:
    """Return a SQL predicate that matches a target number between consecutive double quotes."""
    return f"""EXISTS (FROM unnest(string_split({text}, '"')[2:-2]) pieces(piece)
        JOIN targets ON target = {canonical_number("piece")})"""


IS_ERASED = {
    "messages": is_target("phone_number"),
    "contacts": f"name = '{examples.ERASED_NAME}' OR {is_target('phone_number')}",
    "send_requests": is_target("phone"),
    "receipts": f"""{contains_quoted_target("body")} OR request_id IN (
        SELECT request_id FROM send_requests WHERE {is_target("phone")})""",
    "read_requests": is_target("phone"),
    "thread_requests": is_target("phone"),
    "tool_calls": contains_quoted_target("arguments"),
    "call_receipts": f"""{contains_quoted_target("body")} OR call_id IN (
        SELECT call_id FROM tool_calls WHERE {contains_quoted_target("arguments")})""",
    "gateway_events": contains_quoted_target("payload"),
    "sender_labels": is_target("phone_number"),
}

ERASE_CONTACT = f"""
WITH targets AS (
    SELECT DISTINCT {canonical_number("phone_number")} AS target
    FROM (
        SELECT phone_number FROM contacts WHERE name = '{examples.ERASED_NAME}'
        UNION ALL SELECT '{examples.ERASED_PHONE}'
    )
    WHERE target <> ''
)
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) FILTER (is_erased) AS erased_rows,
               count(*) FILTER (is_erased IS NOT TRUE) AS kept_rows
        FROM (SELECT {condition} AS is_erased FROM {table})"""
    for table, condition in IS_ERASED.items()
)
