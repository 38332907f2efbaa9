"""Plain-Python versions of the jobs' rules, row by row, for small tables."""

import json
import re

import pyarrow.parquet as pq

INT_TEXT = re.compile(r"-?[0-9]+")
RANGES = {"int": (-2 ** 31, 2 ** 31 - 1), "bigint": (-2 ** 63, 2 ** 63 - 1)}
WS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       "
      "         　")
NS = "[^" + re.escape(WS) + "]+"

PROFILE = [("ID", "bigint"), ("Login", "string"), ("Name", "string"), ("HTML_URL", "string"),
           ("Public_Repos", "int"), ("Public_Gists", "int"), ("Followers", "int"),
           ("Following", "int")]
POST = [("id_str", "string"), ("username", "string"), ("tweet", "string"),
        ("location", "string"), ("retweet_count", "bigint"), ("followers_count", "bigint"),
        ("lang", "string")]
REPO = [("id", "int"), ("name", "string"), ("owner", "string"), ("url", "string"),
        ("description", "string")]


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


class Bad(Exception):
    pass


def _no_constant(name):
    raise Bad(name)


def strict_json(text):
    """The parsed value, or Bad when the text is not exactly one JSON value."""
    if text is None:
        raise Bad("null")
    try:
        return json.loads(text, parse_constant=_no_constant)
    except (ValueError, Bad) as exc:
        raise Bad(str(exc)) from exc


def convert(value, kind):
    if value is None:
        return None
    if kind == "string":
        if not isinstance(value, str):
            raise Bad("not a string")
        return value
    if isinstance(value, bool):
        raise Bad("bool")
    if isinstance(value, int):
        number = value
    elif isinstance(value, str) and INT_TEXT.fullmatch(value):
        number = int(value)
    else:
        raise Bad("not an integer")
    low, high = RANGES[kind]
    if not low <= number <= high:
        raise Bad("range")
    return number


def lenient(value, kind):
    try:
        return convert(value, kind)
    except Bad:
        return None


def decode(value_bytes, fields):
    """(fields dict, corrupt) for one message value."""
    try:
        text = None if value_bytes is None else value_bytes.decode("utf-8", "replace")
        obj = strict_json(text)
        if not isinstance(obj, dict):
            raise Bad("not an object")
        return {name: convert(obj.get(name), kind) for name, kind in fields}, False
    except Bad:
        return {name: None for name, _ in fields}, True


def clean(text):
    text = re.sub(r"(?:www\.|https?://)" + NS, "URL", text)
    text = re.sub(r"[^\x00-\x7f]", "", text)
    text = re.sub("@" + NS, "USER", text)
    text = text.replace("RT", "").lower()
    text = re.sub("[^a-z1-9]+", " ", text)
    return text.strip(" ")


def legacy_clean(text):
    raw = text.encode("utf-8")
    try:
        decoded = raw.decode("unicode_escape")
    except UnicodeDecodeError:
        decoded = text
    cut = "" if len(decoded) <= 3 else decoded[2:-1]
    return clean(cut)


def stop_list(root):
    return {r["word"] for r in table(root, "stop_words") if r["lang"] == "en"}


def word_counts(root, topic, fields, text_field, cleaner, by=None):
    stops = stop_list(root)
    counts = {}
    for m in table(root, "topic_messages"):
        if m["topic"] != topic:
            continue
        rec, corrupt = decode(m["value"], fields)
        if corrupt or rec[text_field] is None:
            continue
        for word in cleaner(rec[text_field]).split(" "):
            if word and word not in stops:
                key = (rec[by], word) if by else word
                counts[key] = counts.get(key, 0) + 1
    return counts


def listing_items(root):
    out = []
    for r in table(root, "repo_listings"):
        if r["status"] != 200:
            continue
        try:
            items = strict_json(r["body"])
        except Bad:
            continue
        if not isinstance(items, list):
            continue
        for pos, item in enumerate(items):
            if not isinstance(item, dict):
                continue
            owner = item.get("owner")
            owner = owner if isinstance(owner, dict) else {}
            url = lenient(owner.get("url"), "string")
            key = None if url is None else url.rsplit("/", 1)[-1]
            fork = item.get("fork")
            out.append({"seq": r["seq"], "pos": pos, "repo_id": lenient(item.get("id"), "bigint"),
                        "name": lenient(item.get("name"), "string"),
                        "full_name": lenient(item.get("full_name"), "string"),
                        "owner_login": lenient(owner.get("login"), "string"),
                        "owner_url": url, "owner_key": key,
                        "description": lenient(item.get("description"), "string"),
                        "fork": fork if isinstance(fork, bool) else None})
    return out


def chosen_lookups(root):
    best = {}
    for r in table(root, "profile_responses"):
        cur = best.get(r["login"])
        if cur is None or (r["fetched_at"], r["seq"]) > (cur["fetched_at"], cur["seq"]):
            best[r["login"]] = r
    for r in best.values():
        try:
            body = strict_json(r["body"])
        except Bad:
            body = None
        r["parsed"] = body if isinstance(body, dict) else None
        r["accepted"] = r["status"] == 200 and bool(r["parsed"])
    return best
