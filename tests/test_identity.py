"""Identity groups and device tags against a brute-force union-find in Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from adlens.operators.components import connected_components
from adlens.plans.ods import ods_reference_sql
from tests.compare import duckdb_result

KINDS = ["imei", "mac", "idfa", "androidid", "openudid", "userid"]
DEVICE_ORDER = ["imei", "idfa", "androidid", "mac", "openudid"]
_PLACEHOLDER = re.compile(r"^[0:\-]*$")


def _real(v):
    return v is not None and not (_PLACEHOLDER.match(v) or v == "02:00:00:00:00:00")


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _key(s):
    return s.encode("utf-8")


def brute_groups(data_dir):
    rows = duckdb_result("SELECT batch_day, " + ", ".join(KINDS) + " FROM ad_events", data_dir)
    uf = UnionFind()
    row_ids = []
    for r in rows.itertuples(index=False):
        ids = [f"{k}:{getattr(r, k)}" for k in KINDS if _real(getattr(r, k))]
        for i in ids:
            uf.find(i)
        for i in ids[1:]:
            uf.union(ids[0], i)
        row_ids.append((r.batch_day, ids))
    members = defaultdict(list)
    for node in list(uf.parent):
        members[uf.find(node)].append(node)
    group = {}
    for ms in members.values():
        least = min(ms, key=_key)
        for m in ms:
            group[m] = least
    return group, row_ids


def test_components_on_a_long_chain_and_a_hub(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    hub = [("h", f"m{i:04d}") for i in range(500)]
    edges = spark.createDataFrame(chain + hub, "u string, v string")
    nodes = spark.createDataFrame([(x,) for e in chain + hub for x in e] + [("lonely",)], "node string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert all(got[f"n{i:04d}"] == "n0000" for i in range(301))
    assert got["h"] == "h" and all(got[f"m{i:04d}"] == "h" for i in range(500))
    assert got["lonely"] == "lonely"


def _split_keywords(k):
    if k is None:
        return []
    return [p.strip() for p in re.split(r"[,|，]", k) if p.strip()]


def brute_device_tags(data_dir):
    sql = ods_reference_sql("SELECT " + ", ".join(DEVICE_ORDER) + ", appid, region, city, networkmannername, keywords FROM ods")
    counts = Counter()
    kinds = {}
    for r in duckdb_result(sql, data_dir).itertuples(index=False):
        key = next(((k, getattr(r, k)) for k in DEVICE_ORDER if _real(getattr(r, k))), None)
        if key is None:
            continue
        tags = set()
        for prefix, col in [("app:", "appid"), ("region:", "region"), ("city:", "city"), ("net:", "networkmannername")]:
            v = getattr(r, col)
            if v is not None and v != "":
                tags.add(prefix + v)
        tags.update("kw:" + k for k in _split_keywords(r.keywords))
        for t in tags:
            counts[(key[1], t)] += 1
            counts[("__kinds__", key)] = 1
            kinds.setdefault(key[1], set()).add(key[0])
    return counts, kinds


def _optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()
