"""URL paths, hosts and path templates equal a plain-Python computation."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from bastion.plans import jobs


def prepared(url):
    if url is None:
        return None
    t = url.strip()
    if t in ("", "~", "-"):
        return None
    return t if "://" in t else "http://" + t


def authority_and_path(full):
    rest = full[full.index("://") + 3:]
    auth = re.match(r"[^/?#]*", rest).group(0)
    path = re.match(r"[^?#]*", rest[len(auth):]).group(0)
    last = path.rfind("/")
    segment = path[last + 1:]
    if ";" in segment:
        path = path[:last + 1] + segment[:segment.index(";")]
    return auth, path or "/"


def template(path):
    p = re.sub(r"/\d+", "/:id", path)
    p = re.sub(r"/[0-9a-f]{32,}", "/:hash", p)
    return re.sub(r"/[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", "/:uuid", p)


def ranked(items, k):
    stats = {}
    for row_ord, key in items:
        n, first = stats.get(key, (0, row_ord))
        stats[key] = (n + 1, min(first, row_ord))
    order = sorted(stats.items(), key=lambda kv: (-kv[1][0], kv[1][1]))
    return [(i + 1, key, n) for i, (key, (n, _)) in enumerate(order[:k])], len(stats)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_url_targets_match_plain_python(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = pq.read_table(os.path.join(tables_dir, "alert_log.parquet"),
                         columns=["row_ord", "url"]).to_pylist()
    paths, hosts, patterns = [], [], []
    for r in rows:
        full = prepared(r["url"])
        if full is None:
            continue
        auth, path = authority_and_path(full)
        paths.append((r["row_ord"], path))
        host = auth or next((s for s in path.split("/") if s), "")
        if host and not host[0].isdigit():
            hosts.append((r["row_ord"], host))
        patterns.append((r["row_ord"], template(path)))
    want_paths, n_paths = ranked(paths, 20)
    want_hosts, _ = ranked(hosts, 10)
    want_patterns, n_patterns = ranked(patterns, 15)

    tp = jobs.target_paths(spark, tables_dir).orderBy("rank").collect()
    assert [(r.rank, r.path, r.n) for r in tp] == want_paths
    assert {r.distinct_paths for r in tp} == {n_paths}
    th = jobs.target_hosts(spark, tables_dir).orderBy("rank").collect()
    assert [(r.rank, r.host, r.n) for r in th] == want_hosts
    ep = jobs.endpoint_patterns(spark, tables_dir).orderBy("rank").collect()
    assert [(r.rank, r.pattern, r.n) for r in ep] == want_patterns
    assert {r.distinct_patterns for r in ep} == {n_patterns}
