"""Sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from inboxframe.plans import traffic
from tests.support import query_duckdb, write_data_folder


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, tmp_path):
    empty_dir = write_data_folder(tmp_path, messages=[])
    data_dirs = {
        "generated": f"{data_root}/sf0.1",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def test_active_conversations(spark, data_dir):
    daily_phones_sql = """
        SELECT received_at::DATE, list(DISTINCT phone_number) FROM messages
        WHERE received_at IS NOT NULL AND phone_number IS NOT NULL GROUP BY ALL"""
    phones_by_day = dict(query_duckdb(data_dir, daily_phones_sql).fetchall())
    estimates = traffic.approx_active_conversations(spark, data_dir).collect()
    assert sorted(row.day for row in estimates) == sorted(phones_by_day)
    for row in estimates:
        for window_days in (1, 7, 30):
            days = [
                day for day in phones_by_day if 0 <= (row.day - day).days < window_days
            ]
            exact_count = len({phone for day in days for phone in phones_by_day[day]})
            assert row[f"active_{window_days}d"] == pytest.approx(exact_count, rel=0.02)


def test_read_delay_quantiles(spark, data_dir):
    read_messages_sql = """
        SELECT received_at, read_at FROM messages
        WHERE direction = 'incoming' AND read_at >= received_at ORDER BY read_at - received_at"""
    delays = defaultdict(list)
    for received_at, read_at in query_duckdb(data_dir, read_messages_sql).fetchall():
        for period in ("all", f"{received_at:%Y-%m}"):
            delays[period].append((read_at - received_at).total_seconds())
    estimates = traffic.approx_read_delay_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (key, len(delays[key])) for key in delays
    )
    for period, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(delays[period], estimate) / count <= probability + 0.002
            assert bisect_right(delays[period], estimate) / count >= probability - 0.002


@pytest.mark.parametrize("share", [0.005, 0.05])
def test_heavy_senders(spark, data_dir, share):
    senders_sql = """
        SELECT phone_number FROM messages
        WHERE direction = 'incoming' AND phone_number IS NOT NULL"""
    exact_counts = Counter(
        phone for (phone,) in query_duckdb(data_dir, senders_sql).fetchall()
    )
    total = exact_counts.total()
    estimates = traffic.approx_heavy_senders(spark, data_dir, share).collect()
    heavy_hitters = {
        phone for phone in exact_counts if exact_counts[phone] >= share * total
    }
    assert heavy_hitters <= {row.phone_number for row in estimates}
    for phone, estimated_count, total_incoming in estimates:
        assert exact_counts[phone] >= 0.8 * share * total
        assert abs(estimated_count - exact_counts[phone]) <= 0.1 * share * total
        assert total_incoming == total
