"""Streaming writes to the stored log, and incremental maintenance of its inbox and feed views."""

from collections.abc import Callable
from copy import deepcopy
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.joins import join_null_safe, filter_non_null_keys
from inboxframe.functions.messages import (
    INCOMING,
    MESSAGE_KEY,
    OUTGOING,
    is_unread,
    new_log_row,
)
from inboxframe.functions.times import epoch_micros, from_epoch_micros
from inboxframe.operators.events import parse_received_events, filter_invalid_events
from inboxframe.operators.inbox import compute_read_horizons
from inboxframe.operators.read_state import get_read_targets
from inboxframe.schemas import MESSAGE_COLUMNS
from inboxframe.sources.log_tail import (
    QUARANTINED_EVENTS,
    RECEIVED,
    SENT,
    TIMELY_REQUESTS,
    packed,
)
from inboxframe.sources.message_log import APPLIED_READ_REQUESTS, MessageLog
from inboxframe.sources.table_set import TableSet
from inboxframe.streaming.conversations import CONVERSATION_KEY, conversation_changes
from inboxframe.streaming.live_table import LiveTable, start_publishing
from inboxframe.streaming.runner import (
    StreamOptions,
    has_started,
    open_job_tables,
    await_any_termination,
)
from inboxframe.streaming.seen import KEY_BUNDLE_SCHEMA, bundle_keys, build_dedup_step
from inboxframe.streaming.state import (
    StatefulStep,
    deduplicate_within_partitions,
    combine_steps,
)

_KNOWN_KEYS_SCHEMA = f"{KEY_BUNDLE_SCHEMA}, request_id long"
_KNOWN_UNTIL = "known_until"
_VIEWS = "views"
_SEED = "seed"
_DEDUP_KEYS = {RECEIVED: MESSAGE_KEY, SENT: ["request_id"]}

type Streams = dict[str, DataFrame | StatefulStep]


class LogWriter:
    """Streams one job's output to the tail of a log.

    Messages and sends are deduplicated by storing their keys in the streaming state. Keys added to
    the log by other writers are loaded into that state through the ``known`` stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        log: str | None,
        job: str,
        pace: StreamOptions,
    ):
        self.log = MessageLog.open(
            spark, data_dir, log, resuming=None if pace.compact else job
        )
        self._spark = spark
        self._job = job
        self._pace = pace
        self._known_folder = f"{self.log.tables.location}/streams/{job}_known"
        self._news: DataFrame | None = None

    def known(self) -> DataFrame:
        """Refresh and return the stream of the log's bundled message keys and recorded request IDs."""
        synced_version = self.log.tables.notes.get(_KNOWN_UNTIL, {}).get(self._job, 0)
        if (new_keys := self.log.keys_since(synced_version)) is not None:
            self._news = new_keys
            key_bundles = bundle_keys(
                filter_non_null_keys(new_keys, MESSAGE_KEY), MESSAGE_KEY
            )
            request_ids = filter_non_null_keys(new_keys, ["request_id"]).select(
                "request_id"
            )
            known_keys = key_bundles.unionByName(request_ids, allowMissingColumns=True)
            known_keys.write.mode("append").parquet(self._known_folder)
        return self._spark.readStream.schema(_KNOWN_KEYS_SCHEMA).parquet(
            self._known_folder
        )

    def run(self, streams: Streams, feed_limit: int | None = None) -> None:
        """Write streams to the log tail. With ``feed_limit``, also maintain the inbox and feed.

        An initial pass processes the available input, and the stream options determine whether to
        keep running. A resumed stream may first replay an uncommitted batch that lacks the newly
        loaded keys, so its initial pass also anti-joins against those keys.
        """
        tables = self.log.tables
        catch_up_options = replace(self._pace, every=None, compact=False)
        merged = _merged(streams)
        tail = self.log.attach(self._job, merged)
        original_metadata = deepcopy(tables.notes)
        catch_up_stream = merged
        if self._news is not None and has_started(self._spark, tail.location):
            catch_up_stream = _merged(
                streams, materialize(self._news.distinct(), "known-keys")
            )
        await_any_termination(
            self._spark,
            catch_up_options.start(tail.writer(catch_up_stream), tail.location),
        )
        if self._news is not None:
            tables.notes.setdefault(_KNOWN_UNTIL, {})[self._job] = tables.version
        query_starters = [lambda pace: pace.start(tail.writer(merged), tail.location)]
        if feed_limit is not None:
            # Readers use the previous views until the new ones have caught up and are committed.
            tables.notes[_VIEWS] = f"{_VIEWS}/{tail.generation}-{feed_limit}"
            query_starters.append(self._views(tables.notes[_VIEWS], feed_limit))
            await_any_termination(self._spark, query_starters[-1](catch_up_options))
        if tables.notes != original_metadata:
            tables.commit()
        if self._pace.every:
            interval_options = replace(catch_up_options, every=self._pace.every)
            await_any_termination(
                self._spark, *(start(interval_options) for start in query_starters)
            )

    def _views(
        self, folder: str, limit: int
    ) -> Callable[[StreamOptions], StreamingQuery]:
        """Return a function that starts the inbox and feed query.

        The query is seeded with the log as of the start of the tail, then follows the tail.
        """
        location = f"{self.log.tables.location}/{folder}"
        views = open_job_tables(self._spark, location, self._job, limit=limit)
        if _SEED not in views:
            views.append(_SEED, _build_seed_rows(self.log))
        (seed_folder,) = views.folders_in_use(_SEED)
        seed = self._spark.readStream.schema(views.schema(_SEED)).parquet(seed_folder)
        tail_streams = self.log.tail.follow()
        sources = seed, tail_streams[RECEIVED], tail_streams[SENT]
        messages = reduce(
            DataFrame.union, (df.select(*MESSAGE_COLUMNS) for df in sources)
        )
        read_targets = get_read_targets(tail_streams[TIMELY_REQUESTS])
        read_targets = read_targets.unionByName(
            seed.select(read_targets.columns).dropna()
        )
        changes = conversation_changes(messages, read_targets, limit)
        return partial(start_publishing, views, changes, CONVERSATION_KEY)


def build_incoming_streams(gateway_events: DataFrame, known_keys: DataFrame) -> Streams:
    """Build the streams of deduplicated incoming log rows and of invalid events to quarantine."""
    parsed_events = parse_received_events(gateway_events)
    time = epoch_micros(col("occurred_at")).alias("time")
    valid_events = parsed_events.filter("is_usable").select(
        "event_id", *MESSAGE_KEY, "message", time
    )
    dedup_step = build_dedup_step(
        valid_events,
        MESSAGE_KEY,
        "event_id",
        filter_non_null_keys(known_keys, ["keys"]),
    )
    log_row = struct(*new_log_row(INCOMING, phone="phone_number", time="time"))
    invalid_events = deduplicate_within_partitions(
        parsed_events.filter(~col("is_usable")), ["event_id"]
    )
    return {
        RECEIVED: replace(
            dedup_step,
            result=log_row.withField("received_at", from_epoch_micros(col("time"))),
        ),
        QUARANTINED_EVENTS: filter_invalid_events(invalid_events),
    }


def live_views(spark: SparkSession, log: str) -> LiveTable:
    """Open the table that ``stream_live_inbox`` maintains, for ``read_inbox`` and ``read_feed``."""
    return LiveTable(spark, f"{log}/{TableSet(spark, log).notes[_VIEWS]}")


def _merged(streams: Streams, existing_keys: DataFrame | None = None) -> DataFrame:
    """Union all streams in ``packed`` format, excluding messages and sends in ``existing_keys``."""
    steps = {
        kind: step for kind, step in streams.items() if isinstance(step, StatefulStep)
    }
    packed_rows = packed(
        {kind: df for kind, df in streams.items() if kind not in steps}
    )
    if not steps:
        return packed_rows
    step_results = combine_steps(steps)
    if existing_keys is not None:
        # On both sides of the join, each row has one kind of key set and nulls for the other.
        join_keys = {
            name: col(kind)[name] for kind in steps for name in _DEDUP_KEYS[kind]
        }
        existing_keys = existing_keys.select(*join_keys).dropna("all")
        step_results = join_null_safe(
            step_results.withColumns(join_keys),
            existing_keys,
            list(join_keys),
            "left_anti",
        )
    return step_results.unionByName(packed_rows, allowMissingColumns=True).select(
        *streams
    )


def _build_seed_rows(log: MessageLog) -> DataFrame:
    """Return the minimal rows that reproduce the inbox and feed of the log, excluding its tail."""
    last_sent_at = col("last_sent_at")
    read_horizons = compute_read_horizons(log.stored_rows()).dropna()
    latest_replies = read_horizons.select(
        "phone_number",
        lit(OUTGOING).alias("direction"),
        last_sent_at.alias("received_at"),
        last_sent_at.alias("read_at"),
        lit(None).cast("timestamp_ntz").alias("requested_at"),
    )
    unread = log.stored_rows().filter(is_unread()).select(*MESSAGE_COLUMNS)
    seed = unread.unionByName(latest_replies, allowMissingColumns=True)
    if APPLIED_READ_REQUESTS not in log.tables:
        return seed
    requests_by_phone = log.tables.read(APPLIED_READ_REQUESTS).groupBy("phone_number")
    read_cutoffs = requests_by_phone.agg(F.max("requested_at").alias("requested_at"))
    return seed.unionByName(read_cutoffs, allowMissingColumns=True)
