"""Slices of equal load and scans past a paging limit, against a made-up service that counts and pages."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from feedline.sources import search
from feedline.sources.ranges import Range, equal_slices


def iso(ms):
    return (datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)).isoformat()


class Service:
    """Contacts by ``(modified_ms, id)``; pages past the first ``depth`` matches are refused.

    Contacts of one instant come in no useful order.
    """

    def __init__(self, contacts, depth):
        self.contacts = sorted(contacts, key=lambda c: (c[0], c[1][::-1]))
        self.depth, self.requests = depth, 0

    def __call__(self, endpoint, payload):
        self.requests += 1
        found = self.contacts
        for group in payload.get("filterGroups", []):
            for f in group["filters"]:
                value = f["value"] if f["propertyName"] == "id" else int(f["value"])
                field = 1 if f["propertyName"] == "id" else 0
                test = {"GTE": lambda x, v: x >= v, "LT": lambda x, v: x < v, "GT": lambda x, v: x > v,
                        "LTE": lambda x, v: x <= v}[f["operator"]]
                found = [c for c in found if test(c[field], value)]
        start, limit = int(payload.get("after") or 0), payload["limit"]
        if start + limit > self.depth:
            return 400, {}, "{}"
        page = {"total": len(found), "results": [
            {"id": i, "properties": {"lastmodifieddate": iso(m)}} for m, i in found[start:start + limit]]}
        if start + limit < len(found):
            page["paging"] = {"next": {"after": str(start + limit)}}
        return 200, {}, json.dumps(page)


BULK = 1_700_000_000_000
CASES = {
    "spread": [(BULK + 977 * i, str(i)) for i in range(3000)],
    "bulk edit": [(BULK if i % 10 else BULK - 5000 * i, str(i)) for i in range(3000)],
    "one minute": [(BULK + i % 60_000 if i % 10 else BULK - 10 ** 7 * i, f"id{i}") for i in range(3000)],
    "few": [(BULK, "a"), (BULK, "é"), (BULK + 1, "b")],
    "odd ids": [(BULK, "~" * (i % 7) + chr(0x4E00 + i)) for i in range(90)] + [(BULK, str(i)) for i in range(900)],
    "none": [],
}


@pytest.mark.parametrize("name", CASES)
def test_slices_hold_equal_shares_and_every_contact_once(name):
    contacts = CASES[name]
    service = Service(contacts, 200)
    whole = Range(BULK - 10 ** 11, BULK + 10 ** 8)
    slices = equal_slices(lambda r: search.count_matches(service, "", r), whole, 8)
    assert service.requests < 400
    read = [[(row[4], row[3]) for row in search.walk_ranges(service, "", i, own, 50, ["email"], lambda s: None, depth=200)]
            for i, own in enumerate(slices)]
    assert sorted(c for own in read for c in own) == sorted(contacts)
    if len(contacts) >= 1000:
        assert len(read) >= 4 and max(map(len, read)) <= 2 * len(contacts) / len(read)


def test_contacts_that_cannot_be_told_apart_fail_the_scan():
    service = Service([(BULK, "same")] * 500, 200)
    with pytest.raises(search.PagingLimit):
        list(search.walk_ranges(service, "", 0, [Range(BULK, BULK + 1)], 50, [], lambda s: None, depth=200))
