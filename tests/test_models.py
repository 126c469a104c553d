"""Tests for model accuracy on held-out data, data leakage and edge-case inputs."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from inboxframe.models.forecast import forecast_traffic
from inboxframe.models.reply_likelihood import predict_reply_likelihood
from inboxframe.models.segments import cluster_conversations
from inboxframe.models.sender_kinds import classify_senders
from inboxframe.plans import examples, predictions
from inboxframe.sources.inputs import read_inputs
from inboxframe.sources.tables import read_table
from tests.support import (
    at,
    to_multiset,
    collect_column,
    make_dataframe,
    message,
    query_duckdb,
)

SCORED_PERIOD = examples.SCORING_START, examples.SCORING_END
SCORED_CASES = """
SELECT DISTINCT phone_number, received_at, message, EXISTS (
    FROM messages WHERE phone_number = own.phone_number AND direction = 'outgoing'
      AND received_at BETWEEN own.received_at AND own.received_at + INTERVAL 24 HOUR)
FROM messages own
WHERE direction = 'incoming' AND phone_number IS NOT NULL
  AND received_at >= '2024-03-01' AND received_at < '2024-03-31'"""


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * num_negatives)


def test_reply_model_meets_auc_threshold_on_held_out_month(spark, data_root):
    scored_pdf = examples.reply_likelihood(spark, f"{data_root}/sf0.01").toPandas()
    assert len(scored_pdf) >= 1000
    assert area_under_roc(scored_pdf.replied, scored_pdf.probability) >= 0.75


def test_reply_scores_ignore_future_rows_and_read_state(spark, awkward_dir):
    messages_df = read_table(spark, awkward_dir, "messages")
    cutoff = datetime(2024, 3, 9, 2, 35)
    scored_rows = predict_reply_likelihood(messages_df, *SCORED_PERIOD).collect()
    assert to_multiset([row[:4] for row in scored_rows]) == to_multiset(
        query_duckdb(awkward_dir, SCORED_CASES).fetchall()
    )
    as_of_filter = f"received_at < '{cutoff}' OR received_at = '{cutoff}' AND direction = 'incoming'"
    as_of_scores_df = predict_reply_likelihood(
        messages_df.where(as_of_filter).drop("read_at", "status"), *SCORED_PERIOD
    )
    expected = {
        row[:3]: row.probability for row in scored_rows if row.received_at <= cutoff
    }
    assert len(expected) > 5
    assert {
        row[:3]: row.probability for row in as_of_scores_df.collect()
    } == pytest.approx(expected)


def test_reply_probability_defaults_to_half_without_history(spark):
    messages_df = make_dataframe(
        spark, "messages", [message("a", "incoming", "1", None, datetime(2024, 3, 5))]
    )
    assert collect_column(
        predict_reply_likelihood(messages_df, *SCORED_PERIOD), "probability"
    ) == [0.5]


def test_classify_senders_meets_accuracy_threshold_without_label_leakage(
    spark, data_root
):
    messages_df, labels_df = read_inputs(
        spark, f"{data_root}/sf0.01", "messages", "sender_labels"
    )
    classified_df = classify_senders(messages_df, labels_df)
    held_out_pdf = classified_df.where("held_out").toPandas()
    assert len(held_out_pdf) >= 80
    assert (held_out_pdf.label == held_out_pdf.predicted_kind).mean() >= 0.8
    is_held_out = col("phone_number").rlike(r"[012]\z")
    corrupted_label = when(is_held_out, "falsified").otherwise(col("kind"))
    reclassified_df = classify_senders(
        messages_df, labels_df.withColumn("kind", corrupted_label)
    )
    prediction_cols = ["phone_number", "predicted_kind"]
    assert to_multiset(reclassified_df.select(prediction_cols)) == to_multiset(
        classified_df.select(prediction_cols)
    )


@pytest.mark.parametrize(
    ("tags", "expected"),
    [
        ([], [("10", None, False, None), ("15", None, False, None)]),
        (
            [("10", "spam"), ("15", "spam"), ("15", "person")],
            [("10", "spam", True, None), ("15", None, False, None)],
        ),
        (
            [("10", "spam"), ("15", "person"), ("15", "person"), ("17", "spam")],
            [("10", "spam", True, "person"), ("15", "person", False, "person")],
        ),
    ],
    ids=["no tags", "only held-out and conflicting tags", "one kind"],
)
def test_classify_senders_handles_insufficient_training_data(spark, tags, expected):
    rows = [message("m", "incoming", phone, None, None) for phone in ("10", "15", None)]
    messages_df = make_dataframe(
        spark, "messages", [*rows, message("m", "outgoing", "17", "hi", None)]
    )
    assert to_multiset(
        classify_senders(messages_df, make_dataframe(spark, "sender_labels", tags))
    ) == to_multiset(expected)


def test_classify_senders_has_no_class_count_limit(spark):
    labels = [(f"{i}5", f"kind {i}") for i in range(101)]
    messages_df = make_dataframe(
        spark,
        "messages",
        [message("m", "incoming", *label_row, None) for label_row in labels],
    )
    predicted_kinds = collect_column(
        classify_senders(messages_df, make_dataframe(spark, "sender_labels", labels)),
        "predicted_kind",
    )
    assert len(predicted_kinds) == 101 and None not in predicted_kinds


def test_forecast_uses_older_history_but_ignores_clock_reset_outliers(spark):
    def compute_forecast_total(*weekly_volumes):
        week_offsets = [
            week
            for weeks, count in weekly_volumes
            for week in weeks
            for _ in range(count)
        ]
        timestamps = (
            examples.FORECAST_CUT - timedelta(weeks=offset) for offset in week_offsets
        )
        messages_df = make_dataframe(
            spark,
            "messages",
            [message("m", "incoming", "1", "", ts) for ts in timestamps],
        )
        return sum(
            collect_column(
                forecast_traffic(messages_df, examples.FORECAST_CUT), "forecast"
            )
        )

    recent_volume = range(1, 27), 10
    assert compute_forecast_total(recent_volume, ([1264], 5000)) == pytest.approx(10)
    assert compute_forecast_total(recent_volume, (range(27, 53), 2)) > 11


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_naive_baselines_without_leakage(spark, data_root, scale):
    messages_df = read_table(spark, f"{data_root}/{scale}", "messages")
    cutoff = examples.FORECAST_CUT
    hourly_counts_sql = """
        SELECT date_trunc('hour', received_at), count(*) FROM messages
        WHERE direction = 'incoming' GROUP BY ALL"""
    hourly_counts = dict(
        query_duckdb(f"{data_root}/{scale}", hourly_counts_sql).fetchall()
    )
    hours = [cutoff + timedelta(hours=hour) for hour in range(-168, 168)]
    last_week, actual = np.array(
        [hourly_counts.get(hour, 0) for hour in hours]
    ).reshape(2, 168)
    forecast_pdf = (
        forecast_traffic(messages_df, cutoff).orderBy("hour_start").toPandas()
    )
    assert list(forecast_pdf.hour_start) == hours[168:]
    assert list(forecast_pdf.actual_count) == list(actual)
    forecasts = (forecast_pdf.forecast, last_week, last_week.mean())
    model_error, *baseline_errors = (
        np.square(actual - forecast).sum() for forecast in forecasts
    )
    assert model_error < min(baseline_errors)
    as_of_forecast_df = forecast_traffic(
        messages_df.where(f"received_at < '{cutoff}'"), cutoff
    )
    assert collect_column(as_of_forecast_df, "forecast", order_by="hour_start") == list(
        forecast_pdf.forecast
    )


@pytest.mark.parametrize(
    "times", [[], [None], [at("09:00")], [at("09:00", "2024-03-24")]]
)
def test_forecast_is_finite_with_empty_or_sparse_history(spark, times):
    rows = [message("m", "incoming", None, "", ts) for ts in times]
    messages_df = make_dataframe(spark, "messages", rows)
    forecast = np.array(
        collect_column(forecast_traffic(messages_df, examples.FORECAST_CUT), "forecast")
    )
    assert len(forecast) == 168
    assert np.all(np.isfinite(forecast) & (forecast >= 0))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clusters_are_compact_and_converged(spark, data_root, scale):
    segments_df = predictions.conversation_segments(spark, f"{data_root}/{scale}")
    features_sql = """
        SELECT phone_number, count(*), count(*) FILTER (direction = 'outgoing') / count(*),
               count(*) FILTER (read_at IS NULL) / count(*)
        FROM messages WHERE phone_number IS NOT NULL GROUP BY ALL"""
    assert to_multiset(segments_df.drop("segment")) == to_multiset(
        query_duckdb(f"{data_root}/{scale}", features_sql).fetchall()
    )
    segments_pdf = segments_df.toPandas()
    features = [
        np.log(segments_pdf.message_count),
        segments_pdf.outgoing_share,
        segments_pdf.unread_share,
    ]
    points = np.column_stack(features)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments_pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.98
    assert (
        np.square(points - centroids[segments_pdf.segment]).sum()
        <= np.square(points).sum() / 2
    )


@pytest.mark.parametrize("sizes", [[], [2, 2], [1, 1, 2], [1] * 20 + [40, 41, 42]])
def test_small_input_yields_one_cluster_per_distinct_point(spark, sizes):
    phones = [str(phone) for phone, size in enumerate(sizes) for _ in range(size)]
    messages_df = make_dataframe(
        spark, "messages", [message("m", None, phone, "", None) for phone in phones]
    )
    assignments = set(
        cluster_conversations(messages_df).select("message_count", "segment").collect()
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(sizes))
    )
