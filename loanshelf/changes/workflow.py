"""Apply requests to a persisted database with exactly-once semantics."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanshelf.changes.requests import REJECTED_REQUESTS, RequestType
from loanshelf.operators.frames import (
    deduplicate_requests,
    union_all,
    apply_column_defaults,
)
from loanshelf.operators.joins import lookup_by_keys
from loanshelf.operators.parallel import map_concurrently
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import scratch_scope
from loanshelf.sources.store import TableChange, Snapshot

Feeds = Database | Mapping[str, DataFrame]


@dataclass(frozen=True)
class Result:
    """The ``outcome`` of every request in a batch, and the table changes produced by the accepted requests."""

    decided: Mapping[RequestType, DataFrame]
    changes: Mapping[str, TableChange]

    @staticmethod
    def combined(results: Sequence[Result]) -> Result:
        """Merge results that cover disjoint request types and tables."""
        return Result(
            ChainMap(*(result.decided for result in results)),
            ChainMap(*(result.changes for result in results)),
        )


@dataclass(frozen=True)
class Workflow:
    """An operator that is called with the database and one batch for each request type in ``takes``."""

    operator: Callable[..., Result]
    takes: tuple[RequestType, ...]


def combine_workflows(*workflows: Workflow) -> Workflow:
    """Combine workflows into one step. They must write to different tables and not depend on each other's changes."""
    request_types = tuple(
        request_type for workflow in workflows for request_type in workflow.takes
    )

    def run_combined(db: Database, *batches: DataFrame) -> Result:
        batches_by_type = dict(zip(request_types, batches))
        results = map_concurrently(
            db.spark,
            lambda workflow: workflow.operator(
                db, *map(batches_by_type.get, workflow.takes)
            ),
            workflows,
        )
        return Result.combined(results)

    return Workflow(run_combined, request_types)


def stage_workflows(
    snapshot: Snapshot, workflows: Iterable[Workflow], feeds: Feeds
) -> Snapshot:
    """Run the workflows sequentially, each against the changes staged so far.

    Request logs are written along with the tables and logged requests are skipped, so reruns and requests
    redelivered in a later batch are idempotent. If there is nothing to process, ``snapshot`` itself is returned.
    """
    for workflow in workflows:
        batches = [
            get_pending_requests(snapshot, request_type, feeds)
            for request_type in workflow.takes
        ]
        has_run = all(
            request_type.log.name in snapshot for request_type in workflow.takes
        )
        if has_run and all(batch.isEmpty() for batch in batches):
            continue
        result = workflow.operator(snapshot, *batches)
        snapshot = snapshot.stage({**result.changes, **_build_log_changes(result)})
    return snapshot


def publish_workflows(
    snapshot: Snapshot, workflows: Iterable[Workflow], feeds: Feeds
) -> Snapshot:
    """Run the workflows, publish all their changes as one version and return the reopened snapshot."""
    with scratch_scope(snapshot.spark):
        staged = stage_workflows(snapshot, workflows, feeds)
    return snapshot if staged is snapshot else snapshot.store.publish(staged)


def get_log_entries(
    snapshot: Snapshot, request_type: RequestType, feeds: Feeds
) -> DataFrame:
    """Return the log entries for the requests in ``feeds``, regardless of which run processed them."""
    return lookup_by_keys(
        snapshot[request_type.log.name], feeds[request_type.feed.name], "seq"
    )


def get_pending_requests(
    snapshot: Snapshot, request_type: RequestType, feeds: Feeds
) -> DataFrame:
    """Return the deduplicated requests in ``feeds`` that have not been processed yet."""
    requests = deduplicate_requests(request_type.select(feeds[request_type.feed.name]))
    if request_type.log.name not in snapshot:
        return requests
    return requests.join(
        get_log_entries(snapshot, request_type, feeds), "seq", "left_anti"
    )


def _build_log_changes(result: Result) -> dict[str, TableChange]:
    log_changes = {
        request_type.log.name: TableChange(
            append=apply_column_defaults(df, request_type.log)
        )
        for request_type, df in result.decided.items()
    }
    rejected = union_all(
        request_type.refusals(df) for request_type, df in result.decided.items()
    )
    return {**log_changes, REJECTED_REQUESTS: TableChange(append=rejected)}
