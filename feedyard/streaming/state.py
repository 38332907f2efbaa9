"""Keyed state of streaming jobs: what each key has been told so far.

Spark keeps one small value per key in its state store and saves it together with
the stream's progress, so a restart goes on from the last finished batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from feedyard.schemas import ddl, struct_of


class CountChanges(StatefulProcessor):
    """Remembers each word's count and gives the change that a batch makes."""

    def init(self, handle) -> None:
        self.count = handle.getValueState("count", "number bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = self.count.get()
        number = sum(row.number for row in rows) + (known[0] if known else 0)
        self.count.update((number,))
        if known:
            yield Row(word=key[0], seq=1, op="-U", number=known[0])
            yield Row(word=key[0], seq=2, op="+U", number=number)
        else:
            yield Row(word=key[0], seq=1, op="+I", number=number)

    def close(self) -> None:
        pass


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.table(batch).group_by("word").aggregate([([], "count_all")])
        yield from counts.rename_columns(["word", "number"]).to_batches()


def count_changes(words: DataFrame, mode: str = "Update") -> DataFrame:
    """A stream of words as changes (word, seq, op, number) of their running counts.

    A word's first batch gives an insert ('+I'), each later one its old count ('-U')
    and its new one ('+U').  Repeats of a word are counted before they are sent to its
    state, so a frequent word costs little more than a rare one.  ``mode`` is the
    output mode of the query: the changes themselves are only ever appended.
    """
    return words.select("word").mapInArrow(_counted, "word string, number bigint").groupBy("word") \
        .transformWithState(CountChanges(), "word string, seq int, op string, number bigint", mode, "None")


class FirstLandings(StatefulProcessor):
    """Remembers the landing passed on for a key: its time and numbers, in this order."""

    def __init__(self, numbers: int):
        self.schema = ", ".join(f"n{k} bigint" for k in range(numbers))

    def init(self, handle) -> None:
        self.landed = handle.getValueState("landed", self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        first = min(rows, key=lambda row: row.place)
        known = self.landed.get()
        if not known or tuple(first.place) < tuple(known):
            self.landed.update(tuple(first.place))
            yield first

    def close(self) -> None:
        pass


def first_landings(stream: DataFrame, key: str, order: Sequence[str], mode: str = "Update") -> DataFrame:
    """Pass on the first landing of each ``key``, by a time and any whole numbers.

    A later landing of a key is never passed on.  One that landed before the one passed
    on, as happens when files arrive out of order, follows as its correction.
    """
    numbers = [F.unix_micros(order[0]), *[F.col(c).cast("bigint") for c in order[1:]]]
    place = F.array(*[F.coalesce(n, F.lit(2 ** 63 - 1)) for n in numbers])  # missing ones come last
    rows = stream.select(F.col(key).alias("key"), place.alias("place"), F.struct("*").alias("row"))
    return rows.groupBy("key").transformWithState(FirstLandings(len(order)), rows.schema, mode, "None") \
               .select("row.*")


class WaitingRepositories(StatefulProcessor):
    """Keeps an owner's latest profile, or the repositories that still wait for one.

    Rows are the owner's events, from batch to batch in order of their time ``at`` in
    microseconds: a repository was listed or, without a ``repo_id``, a profile looked up.
    """

    def __init__(self, profile: StructType):
        self.fields = {f.name: f.dataType.simpleString() for f in profile}

    def init(self, handle) -> None:
        self.latest = handle.getValueState("latest", ddl([("at", "bigint"), *self.fields.items()]))
        self.waiting = handle.getListState("waiting", "repo_id bigint, at bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = self.latest.get()
        kept = [] if known else list(self.waiting.get())
        waiting = list(kept)
        for row in sorted(rows, key=lambda r: (r.at, r.repo_id is not None, r.seq)):
            if row.repo_id is not None:
                waiting.append((row.repo_id, row.at))
            else:
                known = (row.at, *[row[name] for name in self.fields])
            if known:
                profile = dict(zip(self.fields, known[1:]))
                for repo_id, at in waiting:
                    yield Row(repo_id=repo_id, listed=at, published=max(at, known[0]), **profile)
                waiting = []
        if known:
            self.latest.update(tuple(known))
            if kept:
                self.waiting.clear()
        elif len(waiting) > len(kept):
            self.waiting.appendList(waiting[len(kept):])

    def close(self) -> None:
        pass


def met_owners(repositories: DataFrame, profiles: DataFrame, spread: int = 8) -> DataFrame:
    """(repo_id, listed, published, the profile's fields) of each repository, as soon as
    its owner's profile is known.

    ``repositories`` is a stream of (repo_id, owner_key, at, seq) and ``profiles`` of
    (login, at, seq, profile).  A repository takes the owner's latest profile by then, or
    waits for the first one that follows.  An owner's repositories are dealt to
    ``spread`` places, each of which hears of all profiles, so one owner with very many
    of them doesn't fill one task.
    """
    kind = profiles.schema["profile"].dataType
    listed = repositories.select(
        F.col("owner_key").alias("owner"), F.pmod("repo_id", F.lit(spread)).cast("int").alias("place"),
        "repo_id", "at", "seq", *[F.lit(None).cast(f.dataType).alias(f.name) for f in kind])
    known = profiles.select(
        F.col("login").alias("owner"), F.explode(F.array(*[F.lit(n) for n in range(spread)])).alias("place"),
        F.lit(None).cast("bigint").alias("repo_id"), "at", "seq", "profile.*")
    found = [("repo_id", "bigint"), ("listed", "bigint"), ("published", "bigint")]
    return listed.union(known).groupBy("owner", "place").transformWithState(
        WaitingRepositories(kind), StructType([*struct_of(found), *kind]), "Append", "None")
