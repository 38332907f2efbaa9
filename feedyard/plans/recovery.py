"""Recovering profile messages that the typed reader can't use.

Producers have written profiles under three styles of names, and some as Python dict
literals instead of JSON.  Such messages are read here by whichever style names all
eight fields, and published again in the declared form.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedyard.functions.json import decode_object, json_object, strict_json, utf8_text
from feedyard.functions.literals import python_literal
from feedyard.operators.lineage import checkpointed
from feedyard.plans.common import topic_batch
from feedyard.schemas import PROFILE_NAMINGS, PROFILE_TOPIC, PROFILE_WIRE_FIELDS, PROFILE_WIRE_NAMES
from feedyard.session import job_folder
from feedyard.sinks.topic import publish
from feedyard.sources.topics import TopicSource, decode_profiles

STYLES = {style: PROFILE_NAMINGS[style] for style in ("wire", "spaced", "api")}
_NAMES = frozenset(name for names in STYLES.values() for name in names)


def _literal_as_json(text: str | None) -> str | None:
    """The profile fields of a Python dict literal as JSON, or None for any other text."""
    try:
        record = python_literal(text or "")
        known = {k: v for k, v in record.items() if isinstance(k, str) and k in _NAMES}
        written = json.dumps(known, ensure_ascii=False, allow_nan=False)
        written.encode("utf-8")  # fails for half a character
        return written
    except (AttributeError, MemoryError, RecursionError, SyntaxError, TypeError, ValueError):
        return None


@F.arrow_udf(T.StringType())
def literal_as_json(texts: pa.Array) -> pa.Array:
    return pa.array(map(_literal_as_json, texts.to_pylist()), pa.string())


def name_style(record: Column) -> Column:
    """The first style of which a JSON object holds all eight names, or null."""
    keys = F.map_keys(record)
    return F.coalesce(*[F.when(F.size(F.array_intersect(keys, F.array(*map(F.lit, names)))) == len(names), style)
                        for style, names in STYLES.items()])


def recovered_profiles(lost: DataFrame) -> DataFrame:
    """``lost`` messages (partition, offset, value) with ``style``, the eight profile fields
    and whether they are ``valid``: one style fits, all values convert and the ID is set."""
    text = F.btrim(utf8_text(F.col("value")), F.lit(" "))
    plain = lost.select("partition", "offset", "value", text.alias("text"),
                        json_object(strict_json(text)).alias("record"))
    literal = F.when(F.col("record").isNull(), F.col("text"))
    read = plain.withColumn("record", F.coalesce(
        "record", json_object(strict_json(literal_as_json(literal)))))
    styled = read.withColumn("style", name_style(F.col("record")))
    fields = [F.coalesce(*[F.when(F.col("style") == style, F.col("record").getItem(names[k]))
                           for style, names in STYLES.items()]) for k in range(len(PROFILE_WIRE_NAMES))]
    renamed = F.when(F.col("style").isNotNull(), F.map_from_arrays(
        F.array(*map(F.lit, PROFILE_WIRE_NAMES)), F.array(*fields)))
    typed = decode_object(styled.withColumn("record", renamed), "record", PROFILE_WIRE_FIELDS,
                          ["partition", "offset", "value", "style"])
    return typed.withColumn("valid", F.col("valid") & F.col("ID").isNotNull())


def profile_message_recovery(spark: SparkSession, root: str, folder: str | None = None,
                             target: TopicSource | None = None) -> DataFrame:
    """Recover profile messages that are corrupt or empty to the typed reader.

    The recovered records are returned and published as declared profile messages; those
    that stay lost are written, as received, to a quarantine table.
    """
    folder = folder or job_folder(spark, "profile_message_recovery")
    decoded = decode_profiles(topic_batch(spark, root, [PROFILE_TOPIC]))
    empty = reduce(and_, [F.col(name).isNull() for name in PROFILE_WIRE_NAMES])
    lost = decoded.where(F.col("corrupt") | empty)
    found = checkpointed(recovered_profiles(lost))  # read once for three outputs
    found.where("not valid").select("partition", "offset", "value") \
         .write.mode("overwrite").parquet(f"{folder}/quarantine")
    rows = found.where("valid").select("partition", "offset", "style", *PROFILE_WIRE_NAMES)
    publish(rows, PROFILE_WIRE_NAMES, target or TopicSource(path=f"{folder}/topic"), PROFILE_TOPIC)
    return rows
