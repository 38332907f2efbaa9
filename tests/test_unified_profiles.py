"""Unified profiles against a plain-Python merge of the three sources."""

import pytest

from feedyard.plans.profiles import FIELDS, unified_profiles
from feedyard.schemas import PROFILE_API_NAMES, PROFILE_WIRE_NAMES
from tests import brute
from tests.conftest import data_dir


def sightings(root):
    """(id, field, value, place, source); a greater place counts."""
    for m in brute.table(root, "topic_messages"):
        record, corrupt = brute.decode(m["value"], brute.PROFILE)
        if m["topic"] == "gh.profiles" and not corrupt:
            for field, name in zip(FIELDS, PROFILE_WIRE_NAMES[1:]):
                yield record["ID"], field, record[name], (m["timestamp"], 3, m["partition"], m["offset"])
    for r in brute.table(root, "profile_responses"):
        try:
            body = brute.strict_json(r["body"]) if r["status"] == 200 else None
        except brute.Bad:
            continue
        if isinstance(body, dict):
            values = [brute.lenient(body.get(n), kind) for n, (_, kind) in zip(PROFILE_API_NAMES, brute.PROFILE)]
            for field, value in zip(FIELDS, values[1:]):
                yield values[0], field, value, (r["fetched_at"], 2, r["seq"], 0)
    cells = {}
    for put in sorted(brute.table(root, "cell_puts"), key=lambda p: p["seq"]):
        if put["family"] == "info":
            cells[put["row_key"], put["qualifier"]] = put
    kinds = dict(zip(FIELDS, [kind for _, kind in brute.PROFILE[1:]]))
    for (key, field), put in cells.items():
        if field in kinds:
            yield (brute.lenient(key, "bigint"), field, brute.lenient(put["value"] or None, kinds[field]),
                   (put["written_at"], 1, put["seq"], 0))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_equals_plain_python(spark, dataset):
    root = data_dir(dataset)
    best, seen = {}, {}
    for ident, field, value, place in sightings(root):
        if ident is not None and value is not None:
            place = (place[0].replace(tzinfo=None), *place[1:])
            seen.setdefault(ident, []).append(place)
            best[ident, field] = max(best.get((ident, field), (place, value)), (place, value), key=lambda b: b[0])
    expected = {ident: (*[best.get((ident, f), (None, None))[1] for f in FIELDS], max(places)[0],
                        len({p[1] for p in places})) for ident, places in seen.items()}
    got = {r.id: tuple(r)[1:] for r in unified_profiles(spark, root).collect()}
    assert got == expected and len({row[-1] for row in expected.values()}) == 3
