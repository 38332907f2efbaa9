"""Running streaming jobs to the end of their available input."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str,
                  starting: AbstractContextManager = nullcontext()) -> None:
    """Start ``writer`` with ``checkpoint``, consume everything available in
    as many micro-batches as the source needs, and stop.

    Progress lives in the checkpoint, so calling this again after new input
    arrived (or after a crash) continues exactly where the last run ended.
    """
    run_all_available([(writer, checkpoint)], starting)


def run_all_available(jobs: list[tuple[DataStreamWriter, str]],
                      starting: AbstractContextManager = nullcontext()) -> None:
    """Run several streaming writers side by side, each with its own
    checkpoint, until each has consumed everything available.

    The writers start inside ``starting``, which ends before they are waited for.
    """
    with starting:
        queries = [writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
                   for writer, checkpoint in jobs]
    failures = []
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            failures.append(str(query.exception()))
    if failures:
        raise RuntimeError("; ".join(failures))
