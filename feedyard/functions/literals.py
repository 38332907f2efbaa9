"""Parsing archived profile lines: JSON objects or Python dict literals.

The archive was written by a Python consumer as ``str(dict)``, so its lines
follow Python's literal grammar (single or double quotes, backslash escapes,
``None``/``True``/``False``), which no JVM parser reads.  The parser runs as
an Arrow UDF: each line is handed to ``json.loads`` and, if
that fails, to ``ast.literal_eval``, both safe literal-only parsers.
"""

from __future__ import annotations

import ast
import json

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedyard.schemas import PROFILE_SPACED_NAMES, PROFILE_WIRE_NAMES, struct_of

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
BIGINT_MIN, BIGINT_MAX = -(2 ** 63), 2 ** 63 - 1

PARSED_PROFILE = struct_of([("id", "bigint"), ("login", "string"), ("name", "string"),
                            ("html_url", "string"), ("public_repos", "int"),
                            ("public_gists", "int"), ("followers", "int"), ("following", "int")])
_SPACED = frozenset(PROFILE_SPACED_NAMES)
_WIRE = frozenset(PROFILE_WIRE_NAMES)


def _reject_constant(name):
    raise ValueError(name)


def _is_int(value, low, high) -> bool:
    return type(value) is int and low <= value <= high


def python_literal(text: str):
    """The value of a text that is one Python literal and nothing else; a
    comment behind it makes it something else."""
    tree = ast.parse(text, mode="eval").body
    if (tree.end_lineno, tree.end_col_offset) != (1, len(text.encode("utf-8"))):
        raise ValueError("text after the literal")
    return ast.literal_eval(tree)


def _is_text(value) -> bool:
    """A string of whole characters, without half of a surrogate pair."""
    return type(value) is str and not any("\ud800" <= c <= "\udfff" for c in value)


def parse_profile_line(line: str | None):
    """The eight profile fields of one archive line, or None if rejected."""
    if line is None:
        return None
    text = line.strip(" ")
    record = None
    try:
        record = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        try:
            record = python_literal(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    if not isinstance(record, dict):
        return None
    keys = set(record)
    if keys == _SPACED:
        names = PROFILE_SPACED_NAMES
    elif keys == _WIRE:
        names = PROFILE_WIRE_NAMES
    else:
        return None
    ident, login, name, url, repos, gists, followers, following = (record[k] for k in names)
    if not _is_int(ident, BIGINT_MIN, BIGINT_MAX):
        return None
    if not all(_is_int(v, INT_MIN, INT_MAX) for v in (repos, gists, followers, following)):
        return None
    if not _is_text(login) or not _is_text(url) or not (name is None or _is_text(name)):
        return None
    return ident, login, name, url, repos, gists, followers, following


@F.arrow_udf(PARSED_PROFILE)
def parse_profile_lines(lines: pa.Array) -> pa.Array:
    """Struct of the parsed fields per line; a null struct for a rejected line."""
    parsed = map(parse_profile_line, lines.to_pylist())
    return pa.array([p and dict(zip(PARSED_PROFILE.names, p)) for p in parsed],
                    to_arrow_type(PARSED_PROFILE))
