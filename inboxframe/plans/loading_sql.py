"""DuckDB reference queries for the log data quality and deduplication jobs."""

LOG_QUALITY = r"""
SELECT rule, bad_rows, total_rows
FROM (
    SELECT count(*) AS total_rows,
           count(*) FILTER (coalesce(message_id, '') IN ('', 'unknown')) AS no_id,
           count(*) FILTER (coalesce(direction, '') NOT IN ('incoming', 'outgoing'))
               AS bad_direction,
           count(*) FILTER (
               NOT regexp_full_match(coalesce(phone_number, ''), '\+1[0-9]{10}|[0-9]{5,6}')
           ) AS bad_phone,
           count(*) FILTER (coalesce(message, '') = '') AS no_content,
           count(*) - count(received_at) AS undated,
           count(*) FILTER (read_at < received_at) AS read_before_received,
           count(*) FILTER ((read_at IS NOT NULL) <> (coalesce(status, '') = 'read'))
               AS status_mismatch,
           count(*) - count(DISTINCT messages) AS repeated_row
    FROM messages
) UNPIVOT (bad_rows FOR rule IN (COLUMNS(* EXCLUDE (total_rows))))"""

MERGE_REPEATED_MESSAGES = """
SELECT message_id, direction, phone_number, max(message) AS message,
       min(received_at) AS received_at,
       min(read_at) AS read_at,
       first(status ORDER BY read_at NULLS LAST, status NULLS LAST) AS status,
       max(source) AS source, count(*) AS copies
FROM (
    SELECT *, if(message_id NOT IN ('unknown', '')
                     AND direction IS NOT NULL AND phone_number IS NOT NULL,
                 0, row_number() OVER ()) AS single
    FROM messages
)
GROUP BY message_id, direction, phone_number, single"""
