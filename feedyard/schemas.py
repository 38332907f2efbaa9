"""Record layouts: field names and Spark types of each record kind."""

from __future__ import annotations

from pyspark.sql import types as T

# Profile fields as (wire name, type).  The same eight fields also travel
# under spaced names (archives, CSV headers) and warehouse names (tables).
PROFILE_WIRE_FIELDS = [
    ("ID", "bigint"), ("Login", "string"), ("Name", "string"), ("HTML_URL", "string"),
    ("Public_Repos", "int"), ("Public_Gists", "int"), ("Followers", "int"), ("Following", "int"),
]
PROFILE_WIRE_NAMES = [name for name, _ in PROFILE_WIRE_FIELDS]
PROFILE_SPACED_NAMES = ["ID", "Login", "Name", "HTML URL", "Public Repos", "Public Gists",
                        "Followers", "Following"]
WAREHOUSE_COLUMNS = [
    ("id", "bigint"), ("login", "string"), ("name", "string"), ("html_url", "string"),
    ("public_repos", "int"), ("public_gists", "int"), ("num_followers", "int"),
    ("num_following", "int"),
]
WAREHOUSE_NAMES = [name for name, _ in WAREHOUSE_COLUMNS]
# Field names of the profile lookup response body, in wire-field order.
PROFILE_API_NAMES = ["id", "login", "name", "html_url", "public_repos", "public_gists",
                     "followers", "following"]
# Wide-column qualifiers of a profile row, in field order.
CELL_QUALIFIERS = ["login", "name", "html_url", "public_repos", "public_gists",
                   "followers", "following"]

# Declared post fields of the post topic (favorite_count travels but is
# not declared).
POST_WIRE_FIELDS = [
    ("id_str", "string"), ("username", "string"), ("tweet", "string"), ("location", "string"),
    ("retweet_count", "bigint"), ("followers_count", "bigint"), ("lang", "string"),
]
POST_WIRE_NAMES = [name for name, _ in POST_WIRE_FIELDS]

# Repository records of the repository topic.
REPO_WIRE_FIELDS = [
    ("id", "int"), ("name", "string"), ("owner", "string"), ("url", "string"),
    ("description", "string"),
]

# Kafka's row shape; offline topics are Parquet folders of these rows.
TOPIC_ROW = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

PROFILE_TOPIC = "gh.profiles"
POST_TOPIC = "social.posts"
REPO_TOPIC = "gh.repos"


def ddl(fields) -> str:
    """``name type, ...`` DDL text for a field list (names back-quoted)."""
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


_SIMPLE_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
                 "boolean": T.BooleanType(), "double": T.DoubleType(),
                 "timestamp": T.TimestampType()}


def struct_of(fields) -> T.StructType:
    """StructType of a [(name, simple type name)] list, built without a session."""
    return T.StructType([T.StructField(name, _SIMPLE_TYPES[kind]) for name, kind in fields])


PROFILE_NAMINGS = {"wire": PROFILE_WIRE_NAMES, "spaced": PROFILE_SPACED_NAMES,
                   "warehouse": WAREHOUSE_NAMES, "api": PROFILE_API_NAMES}


def rename_profile_fields(df, source: str, target: str):
    """Keep the eight profile fields of ``df`` named in the ``source`` style
    and rename them to the ``target`` style ('wire', 'spaced', 'warehouse'
    or 'api')."""
    from pyspark.sql import functions as F
    pairs = zip(PROFILE_NAMINGS[source], PROFILE_NAMINGS[target])
    return df.select(*[F.col(f"`{a}`").alias(b) for a, b in pairs])
