"""Sending documents to a live search index as a stream.

Executors send bulk requests; the index answers for each document.  Documents that it
could not take for now are sent again, and one that it refuses fails the batch, so none
is lost unseen.  Ids come from the data and versions only rise, so a batch that is sent
again after a failure changes nothing.  When a whole batch has arrived, its indexes are
refreshed and show it.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, WriterCommitMessage
from pyspark.sql.streaming import DataStreamWriter

# Sends a request (path, body) and returns the parsed answer.
Transport = Callable[[str, str], dict]
BULK_DOCUMENTS, ATTEMPTS = 1000, 6
STALE, BUSY = 409, (429, 500, 502, 503, 504)  # a newer version is there; try again later


def http_transport(url: str, headers: dict[str, str] | None = None, timeout: float = 60) -> Transport:
    """Requests to the index server at ``url``."""
    def send(path: str, body: str) -> dict:
        request = urllib.request.Request(
            f"{url.rstrip('/')}/{path}", body.encode(), method="POST",
            headers={"Content-Type": "application/x-ndjson", **(headers or {})})
        with urllib.request.urlopen(request, timeout=timeout) as answer:
            return json.load(answer)
    return send


def deliver(documents: Iterable[Row], send: Transport, attempts: int = ATTEMPTS, pause: float = 1.0) -> None:
    """Send ``documents`` (index_name, id, version, source) in one bulk request, and those that it
    could not take again, each time after twice the pause."""
    waiting = list(documents)
    for attempt in range(attempts):
        if attempt:
            time.sleep(pause * 2 ** (attempt - 1))
        lines = []
        for doc in waiting:
            action = {"_index": doc.index_name, "_id": doc.id, "version": doc.version, "version_type": "external_gte"}
            lines += [json.dumps({"index": action}), doc.source]
        try:
            answer = send("_bulk", "\n".join(lines) + "\n")
        except OSError:  # no answer: all may or may not have arrived
            continue
        states = [item["index"]["status"] for item in answer["items"]]
        refused = [(doc.id, s) for doc, s in zip(waiting, states) if s >= 300 and s != STALE and s not in BUSY]
        if refused:
            raise ValueError(f"the index refused {len(refused)} documents, first {refused[0]}")
        waiting = [doc for doc, state in zip(waiting, states) if state in BUSY]
        if not waiting:
            return
    raise TimeoutError(f"{len(waiting)} documents not delivered after {attempts} attempts")


@dataclass
class Delivered(WriterCommitMessage):
    indexes: frozenset[str]


class BulkWriter(DataSourceStreamWriter):
    def __init__(self, send: Transport, pause: float):
        self.send, self.pause = send, pause

    def write(self, iterator: Iterator[Row]) -> Delivered:
        indexes = set()
        for documents in batched(iterator, BULK_DOCUMENTS):
            deliver(documents, self.send, pause=self.pause)
            indexes.update(doc.index_name for doc in documents)
        return Delivered(frozenset(indexes))

    def commit(self, messages: list[Delivered | None], batchId: int) -> None:
        for index in sorted(set().union(*(m.indexes for m in messages if m))):
            self.send(f"{index}/_refresh", "")

    def abort(self, messages: list[Delivered | None], batchId: int) -> None:
        """Nothing to undo: the batch is sent again and replaces its own documents."""


def live_documents(df: DataFrame, index: str, doc_id: Column, version: Column,
                   fields: Sequence[str]) -> DataFrame:
    """Rows as documents (index_name, id, version, source) of ``index``, nulls kept."""
    source = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(F.lit(index).alias("index_name"), doc_id.cast("string").alias("id"),
                     version.cast("bigint").alias("version"), source.alias("source"))


def live_writer(documents: DataFrame, send: Transport, pause: float = 1.0) -> DataStreamWriter:
    """A writer that sends a stream of ``live_documents`` through ``send``."""
    class BulkIndex(DataSource):
        @classmethod
        def name(cls) -> str:
            return "bulk_index"

        def streamWriter(self, schema, overwrite) -> BulkWriter:
            return BulkWriter(send, pause)

    spark = documents.sparkSession
    spark.dataSource.register(BulkIndex)
    # Spark looks the name up in the thread's active session, and a thread of the caller's
    # own has none until it makes a table.
    spark.createDataFrame([], documents.schema)
    return documents.writeStream.format("bulk_index")
