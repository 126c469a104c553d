"""Property-based tests for cross-operator invariants that hold for any message log."""

from functools import reduce

from hypothesis import given, settings
from hypothesis import strategies as st

from inboxframe.operators import inbox, read_state, threads
from tests.support import at, to_multiset, make_dataframe, message

PHONES = ["+12025550101", "55501", "+155501", ""]
TIMES = st.sampled_from([at("09:00"), at("09:01"), at("09:02"), None])
LOGS = st.lists(
    st.builds(
        message,
        st.sampled_from(["a", "b", None]),
        st.sampled_from(["incoming", "outgoing", None]),
        st.sampled_from([*PHONES, None]),
        st.sampled_from(["x", "", None]),
        TIMES,
        st.none() | TIMES,
    ),
    min_size=40,
    max_size=60,
)
fast_hypothesis_settings = settings(
    max_examples=3, deadline=None, derandomize=True, database=None
)


@fast_hypothesis_settings
@given(LOGS)
def test_new_messages_match_inbox_new_counts(spark, log_rows):
    messages_df = make_dataframe(spark, "messages", log_rows)
    contacts_df = make_dataframe(spark, "contacts", [("55501", "Bank")])
    inbox_rows = inbox.inbox(messages_df.repartition(3), contacts_df).collect()
    assert all(row.truly_new_count <= row.unread_count for row in inbox_rows)
    expected = [
        (row.phone_number,) for row in inbox_rows for _ in range(row.truly_new_count)
    ]
    assert to_multiset(
        inbox.new_messages(messages_df, contacts_df).select("phone_number")
    ) == to_multiset(expected)


@fast_hypothesis_settings
@given(LOGS)
def test_final_reply_resets_new_count_and_preserves_unread_count(spark, log_rows):
    replies = [
        message("r", "outgoing", phone, "", at("23:00"), at("23:00"))
        for phone in PHONES
    ]
    before_df, after_df = (
        inbox.conversation_counts(make_dataframe(spark, "messages", rows)).dropna(
            subset="phone_number"
        )
        for rows in (log_rows, log_rows + replies)
    )
    assert to_multiset(after_df) == to_multiset(
        [(*counts[:-1], 0) for counts in before_df.collect()]
    )


@fast_hypothesis_settings
@given(LOGS)
def test_bulk_operators_match_repeated_single_calls(spark, log_rows):
    messages_df = make_dataframe(spark, "messages", log_rows)
    read_requests = [
        ("+155501", at("10:00")),
        ("55501", at("11:00")),
        ("+1", at("12:00")),
    ]
    sequential_df = reduce(
        lambda df, request: read_state.mark_read(df, *request),
        read_requests,
        messages_df,
    )
    bulk_df = read_state.mark_read_many(
        messages_df, make_dataframe(spark, "read_requests", read_requests)
    )
    assert to_multiset(bulk_df) == to_multiset(sequential_df)
    threads_df = threads.threads(
        messages_df, make_dataframe(spark, "thread_requests", [(PHONES[0], 4)])
    )
    assert to_multiset(threads_df.drop("phone_number")) == to_multiset(
        threads.thread(messages_df, PHONES[0], 4)
    )
