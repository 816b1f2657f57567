"""Run streaming queries, resuming from their checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shortfall.operators.changes import ensure_signed
from shortfall.session import clone_session
from shortfall.sources import storage
from shortfall.sources.claims import claimed
from shortfall.sources.feed import ChangeFeed, changes_to
from shortfall.sources.landed import change_feed, rewrites
from shortfall.sources.schemas import FACT_TABLES
from shortfall.sources.tables import (
    CATALOG_PREFIX,
    SourceError,
    read_stream,
    resolve_table_path,
)

# State by day and branch is a few thousand rows at any data volume, and every state partition costs a file per batch.
_SMALL_STATE_PARTITIONS = "2"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. By default it processes all available data in one micro-batch and stops.

    With an `interval`, such as '5 minutes', it runs until its query is stopped. `on_start` is called with that query.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    on_start: Callable[[StreamingQuery], object] | None = None


class StreamingJob:
    """A streaming job over one source, checkpointed under `output_dir`. A failed batch is retried on the next run.

    The job runs in a clone of the caller's session, so its settings do not affect other jobs, and it locks its output
    directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | None,
        output_dir: str,
        trigger_config: TriggerConfig,
    ):
        self._session = clone_session(spark)
        self._source = source
        self._folder = output_dir
        self._pace = trigger_config
        self._paths: dict[str, str] = {}

    def follow(self, table_name: str) -> DataFrame:
        """Stream a fact table: signed changes from the change feed of a landed table, otherwise rows from new files."""
        if not str(self._source).startswith(CATALOG_PREFIX):
            path = resolve_table_path(self._session, self._source, table_name)
            feed = change_feed(self._session, path)
            has_feed = (
                not storage.get_file_version(self._session, path) and feed.deliveries()
            )
            # A stream that started on files must keep reading them; switching to a new feed would double-count rows.
            is_first_run = not storage.exists(
                self._session, f"{self._folder}/checkpoint"
            )
            read_mode = "feed" if has_feed and is_first_run else "files"
            if (
                storage.get_or_create_marker(
                    self._session, f"{self._folder}/reads/{table_name}", read_mode
                )
                == "feed"
            ):
                return changes_to(feed.stream(self._pace.files_per_batch), table_name)
            self._paths[table_name] = path
        return read_stream(
            self._session, self._source, table_name, self._pace.files_per_batch
        )

    def signed_facts(self) -> list[DataFrame]:
        """Return signed change streams for cuts and invoice lines. Without a change feed, every row is an insert."""
        return [ensure_signed(self.follow(table_name)) for table_name in FACT_TABLES]

    def changes(self, feed_path: str) -> list[DataFrame]:
        """Return signed change streams for cuts and invoice lines from the change feed at `feed_path`."""
        change_stream = ChangeFeed(self._session, str(feed_path)).stream(
            self._pace.files_per_batch
        )
        return [changes_to(change_stream, table_name) for table_name in FACT_TABLES]

    def run_merges(
        self, stream_df: DataFrame, merge: Callable[[int, DataFrame], object]
    ) -> None:
        """Call `merge` on each micro-batch, using the batch ID as the delivery number."""
        self._run(stream_df, "append", merge)

    def run_snapshots(
        self, totals: DataFrame, publish: Callable[[DataFrame], object]
    ) -> None:
        """Call `publish` with a full snapshot of a small streaming aggregate after each micro-batch."""

        def publish_snapshot(_: int, snapshot: DataFrame) -> None:
            snapshot.persist()
            try:
                # Materialize every partition to commit the state, even if `publish` reads only part of the snapshot.
                snapshot.write.format("noop").mode("overwrite").save()
                publish(snapshot)
            finally:
                snapshot.unpersist()

        self._session.conf.set("spark.sql.shuffle.partitions", _SMALL_STATE_PARTITIONS)
        self._run(totals, "complete", publish_snapshot)

    def _run(
        self,
        stream_df: DataFrame,
        output_mode: str,
        batch_handler: Callable[[int, DataFrame], object],
    ) -> None:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            lock.confirm()
            self._refuse_rewritten_days()
            batch_handler(batch_id, batch_df)

        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with claimed(self._session, self._folder) as lock:
            self._refuse_rewritten_days()
            query = writer.option(
                "checkpointLocation", f"{self._folder}/checkpoint"
            ).start()
            try:
                if self._pace.on_start:
                    self._pace.on_start(query)
                query.awaitTermination()
            finally:
                query.stop()

    def _refuse_rewritten_days(self) -> None:
        """A stream of files cannot take rows back, so it must not go on once stored rows were changed or removed."""
        for table_name, path in self._paths.items():
            current_rewrites = rewrites(self._session, path)
            initial_rewrites = storage.get_or_create_marker(
                self._session,
                f"{self._folder}/rewrites_at_start/{table_name}",
                " ".join(current_rewrites),
            )
            if new_rewrites := set(current_rewrites) - set(initial_rewrites.split()):
                raise SourceError(
                    f"rows of {table_name} from {min(new_rewrites).split('_')[0]} on were changed or removed after this stream"
                    " began; start it again with a new output folder"
                )
