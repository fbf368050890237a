"""Run streaming jobs, either once or in a polling loop."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum, auto
from threading import Event

from pyspark.sql import DataFrame

from loanshelf.changes.requests import RequestType
from loanshelf.changes.workflow import get_pending_requests
from loanshelf.operators.frames import apply_column_defaults
from loanshelf.operators.parallel import map_concurrently
from loanshelf.schema import Table
from loanshelf.sources.scratch import scratch_scope
from loanshelf.sources.store import (
    TableChange,
    Snapshot,
    VersionedStore,
    VersionConflictError,
)
from loanshelf.streaming.inbox import read_stream, ingest_new_requests

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CycleContext:
    """Inputs to one cycle: the snapshot at the start of the turn, the latest snapshot, and each feed's new requests."""

    opening: Snapshot
    current: Snapshot
    arrivals: Mapping[str, DataFrame]

    @property
    def opens_turn(self) -> bool:
        return self.opening.version == self.current.version

    def requests(self, request_type: RequestType) -> DataFrame:
        """Return the new requests of one type, excluding those processed by any job before this turn."""
        return get_pending_requests(self.opening, request_type, self.arrivals)

    def log(
        self, request_type: RequestType, decisions: DataFrame
    ) -> dict[str, TableChange]:
        """Build the change that writes new and revised decisions to the shared log, so no other job reapplies them."""
        entries = apply_column_defaults(decisions, request_type.log)
        if self.opens_turn:
            return {request_type.log.name: TableChange(append=entries)}
        new_requests = self.arrivals[request_type.feed.name]
        new_entries, revised_entries = (
            entries.join(new_requests, "seq", how) for how in ("left_semi", "left_anti")
        )
        return {
            request_type.log.name: TableChange(
                append=new_entries, upsert=revised_entries
            )
        }


class StreamRole(Enum):
    """How a stream accesses the stored tables."""

    CHANGES_TABLES = auto()
    READS_TABLES = auto()
    NEEDS_NO_TABLES = auto()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose ``fold`` function processes one cycle's requests and returns the staged snapshot.

    A *turn* is a sequence of cycles during which no other job changes the stored tables. Within a turn, the stream can
    evaluate all requests against the opening snapshot and use its ``state`` tables to revise a decision when a request
    arrives out of order. Once another job commits a change, those decisions are final: the next cycle starts a new turn
    from the latest snapshot with empty state. A read-only stream then reprocesses its entire inbox.
    """

    name: str
    feeds: tuple[Table, ...]
    fold: Callable[[CycleContext], Snapshot]
    state: tuple[str, ...] = ()
    role: StreamRole = StreamRole.CHANGES_TABLES

    def catch_up(
        self, store: VersionedStore, data_dir: str, files_per_batch: int | None = None
    ) -> Snapshot:
        """Process all new requests from the feeds in ``data_dir`` and return the resulting snapshot."""
        current = (
            store.open()
            if self.role is StreamRole.NEEDS_NO_TABLES
            else store.open_or_adopt(data_dir)
        )
        progress = current.history.progress.get(
            self.name, {"cycle": 0, "opening": current.version}
        )
        cycle_number = progress["cycle"] + 1
        start_version = progress.get("since", progress["opening"])
        is_state_stale = (
            self.role is not StreamRole.NEEDS_NO_TABLES
            and progress.get("revision") != current.history.revision
        )
        needs_full_refresh = cycle_number == 1 or (
            is_state_stale and self.role is StreamRole.READS_TABLES
        )

        def ingest_feed(feed: Table) -> DataFrame:
            stream = read_stream(store.spark, data_dir, feed, files_per_batch)
            feed_dir = f"{stream_folder(store, self.name)}/from-version-{start_version}/{feed.name}"
            return ingest_new_requests(
                stream, feed_dir, cycle_number, whole_inbox=needs_full_refresh
            )

        batches = map_concurrently(store.spark, ingest_feed, self.feeds)
        if not needs_full_refresh and all(batch.isEmpty() for batch in batches):
            return current
        if needs_full_refresh or is_state_stale:
            opening = current = current.without_tables(*self.state)
        else:
            opening = store.open(progress["opening"])
        with scratch_scope(store.spark):
            staged = self.fold(
                CycleContext(
                    opening,
                    current,
                    {feed.name: batch for feed, batch in zip(self.feeds, batches)},
                )
            )
        progress = {
            "cycle": cycle_number,
            "since": start_version,
            "opening": opening.version,
            "revision": staged.history.revision,
        }
        return store.publish(
            staged.with_history(
                progress={**staged.history.progress, self.name: progress}
            )
        )


def stream_folder(store: VersionedStore, job_name: str) -> str:
    """Return the directory for a job's checkpoints and inboxes, located alongside the tables they belong to."""
    return f"{store.root}/streams/{job_name}"


def run_polling_loop(
    run_cycle: Callable[[], object], stop_event: Event, pause_seconds: float = 60
) -> None:
    """Call ``run_cycle`` repeatedly until ``stop_event`` is set. A cycle that hits a version conflict is retried."""
    while not stop_event.is_set():
        try:
            run_cycle()
        except VersionConflictError as conflict:
            _log.warning("%s The cycle will be repeated.", conflict)
        stop_event.wait(pause_seconds)
