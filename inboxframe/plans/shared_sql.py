"""SQL fragments shared by the DuckDB reference queries."""

NEWEST_FIRST = """received_at DESC NULLS FIRST, message_id DESC NULLS FIRST,
    direction DESC NULLS FIRST, message DESC NULLS FIRST, read_at DESC NULLS FIRST"""

OLDEST_FIRST = """received_at NULLS LAST, message_id NULLS LAST, direction NULLS LAST,
    message NULLS LAST, read_at NULLS LAST"""

DIRECTION_COUNTS = """count(*) FILTER (direction = 'incoming') AS incoming_count,
    count(*) FILTER (direction = 'outgoing') AS outgoing_count"""

BODY = "coalesce(nullif(message, ''), '(no content)')"
ARROW = "CASE WHEN direction = 'outgoing' THEN '→' ELSE '←' END"
STAR = "CASE WHEN read_at IS NULL THEN ' *' ELSE '' END"
SHORT_TIME = "coalesce(strftime(received_at, '%m-%d %H:%M'), '?')"
LONG_TIME = "coalesce(strftime(received_at, '%Y-%m-%d %H:%M'), '?')"


def preview(text: str) -> str:
    """Return SQL that truncates text longer than 50 characters and appends an ellipsis."""
    return (
        f"CASE WHEN length({text}) > 50 THEN left({text}, 50) || '...' ELSE {text} END"
    )


def short_code(phone: str) -> str:
    """Return SQL that strips the ``+1`` country prefix from a short code."""
    return f"""CASE WHEN starts_with({phone}, '+1') AND length({phone}) <= 8
        THEN substr({phone}, 3) ELSE {phone} END"""


def canonical_number(phone: str) -> str:
    """Return SQL that normalizes a phone number to its canonical form."""
    stripped = f"regexp_replace({phone}, '[ ()-]', '', 'g')"
    return f"""CASE WHEN regexp_full_match({stripped}, '[0-9]{{10}}') THEN '+1' || {stripped}
        WHEN regexp_full_match({stripped}, '1[0-9]{{10}}') THEN '+' || {stripped}
        ELSE {short_code(stripped)} END"""


def display_name(phone: str) -> str:
    """Return SQL that looks up a single contact name, falling back to the phone number."""
    return f"coalesce((SELECT min(name) FROM contacts c WHERE c.phone_number = {phone}), {phone})"


def seconds(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def try_parse_json(text: str) -> str:
    """Return SQL that parses a string as JSON, yielding null if it is invalid."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def json_string_field(text: str, field: str) -> str:
    """Return SQL that extracts a top-level JSON field, yielding null unless it is a string."""
    return f"""CASE WHEN json_type({try_parse_json(text)}, '$.{field}') = 'VARCHAR'
        THEN json_extract_string({try_parse_json(text)}, '$.{field}') END"""


def with_is_new(log: str) -> str:
    """Return a subquery adding ``is_new``, based on the absence of a reply, not a read horizon."""
    return f"""(
        SELECT *, direction = 'incoming' AND read_at IS NULL AND NOT EXISTS (
            SELECT 1 FROM {log} reply
            WHERE reply.phone_number = own.phone_number AND reply.direction = 'outgoing'
              AND reply.received_at >= coalesce(own.received_at, '-infinity')
        ) AS is_new
        FROM {log} own
    )"""


def counts(log: str) -> str:
    """Return a subquery aggregating inbox counts for each phone number with unread rows."""
    return f"""(
        SELECT phone_number, max(received_at) AS last_activity,
               count(*) FILTER (direction = 'incoming') AS unread_count,
               count(*) FILTER (is_new) AS truly_new_count
        FROM {with_is_new(log)} WHERE read_at IS NULL GROUP BY ALL
    )"""


def inbox_entries(log: str) -> str:
    """Return a query for the unsorted inbox entries of ``log``."""
    return f"""
        SELECT phone_number, coalesce(name, phone_number) AS contact_name,
               counted.* EXCLUDE (phone_number)
        FROM {counts(log)} counted LEFT JOIN contacts USING (phone_number)
        WHERE unread_count > 0"""
