"""A made-up search service for tests: recorded responses keyed by URL, served in order."""

import json

BASE = "https://search.invalid/v1/projects/demo/search"


def page(ids, nxt=None, links="list"):
    feats = [{"type": "Feature", "id": f"f{i}", "geometry": {"type": "Point", "coordinates": [i, i]},
              "properties": {"name": f"n{i}", "level": i + 0.7, "ok": True}} for i in ids]
    body = {"type": "FeatureCollection", "features": feats}
    if links == "list":
        body["links"] = [{"rel": "next", "href": nxt}] if nxt else []
    elif links == "null":
        body["links"] = None
    return json.dumps(body)


# url -> list of (status, headers, body); the last entry repeats
RESPONSES = {
    BASE: [(200, {}, page([1, 2], BASE + "?c=2"))],
    BASE + "?c=2": [(503, {}, "busy"), (503, {}, "busy"), (200, {}, page([3, 4], BASE + "?c=3"))],
    BASE + "?c=3": [(200, {}, page([], BASE + "?c=4"))],
    BASE + "?c=4": [(200, {}, page([5], links="none"))],
}
CALLS = []


def fetch(method, url, body, headers, timeout):
    CALLS.append((method, url))
    queue = RESPONSES[url]
    n = sum(1 for m, u in CALLS if u == url) - 1
    return queue[min(n, len(queue) - 1)]


def missing(method, url, body, headers, timeout):
    return 404, {}, "gone"
