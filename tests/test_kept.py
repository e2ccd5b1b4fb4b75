"""Jobs on kept tables: nightly runs, upserts into buckets, refused rows, masking, erasure and
click attribution."""

from __future__ import annotations

import os
import random
from functools import partial

import pandas as pd
import pytest

from adlens.plans import attribution, jobs, privacy
from adlens.plans.ingest import ingest_days
from adlens.sources import landed, tables


# ---------------------------------------------------------------- reports and nightly runs


# ---------------------------------------------------------------- upserts into buckets


# ---------------------------------------------------------------- personal data


def test_rejects_are_masked_too(spark, scratch, sf0001):
    lines = landed.ad_log_lines(spark, sf0001)
    mask = partial(privacy.mask_personal_data, key="k")
    ingest_days(spark, lines, landed.ip_region(spark, sf0001), landed.ip_geo(spark, sf0001), jobs.batch_days(lines), f"{scratch}/ods", f"{scratch}/rejects", mask)
    raw = {r["line"] for r in lines.collect()}
    stored = {r["line"] for r in tables.read_table(spark, f"{scratch}/rejects").collect()}
    assert stored and not stored & raw and all(len(line) == 64 for line in stored)
    ips = {r["ip"] for r in tables.read_table(spark, f"{scratch}/ods").select("ip").collect()}
    assert all(not ip or len(ip) == 64 for ip in ips)


def test_erasure_follows_long_chains(spark, scratch):
    """Made-up people: a chain of 30 devices, of which only the first row names the user."""
    fields = "uuid string, imei string, mac string, idfa string, androidid string, openudid string, userid string, dt string"
    chain = [(f"c{i}", f"i{i}", f"m{i + i % 2}" if i % 2 else f"m{i}", f"a{(i + 1) // 2}", None, None, "asks" if i == 0 else None, f"d{i % 3}") for i in range(30)]
    chain = [(u, i, m, None if n % 2 else a, f"x{n // 2}", None, user, dt) for n, (u, i, m, a, _, _, user, dt) in enumerate(chain)]
    links = [(f"l{i}", f"i{i}", None, None, None, f"o{i}", None, "d3") for i in range(30)] + [(f"k{i}", f"i{i + 1}", None, None, None, f"o{i}", None, "d3") for i in range(29)]
    others = [("other", "z1", None, None, None, None, "stays", "d0"), ("nobody", None, "", None, "000", None, None, "d1")]
    rows = spark.createDataFrame(chain + links + others, fields)
    path, log = f"{scratch}/ods", f"{scratch}/log"
    tables.replace_table(rows, path, "dt")
    users = spark.createDataFrame([("asks",), ("unknown",), (None,)], "userid string")
    for _ in range(2):
        privacy.erase_people(spark, users, rows, {path: "dt"}, log)
        assert sorted(r["uuid"] for r in tables.read_table(spark, path).collect()) == ["nobody", "other"]
        erased = tables.read_table(spark, log)
        assert sum(r["rows"] for r in erased.collect()) == 89 and erased.columns == ["table", "day", "rows", "entry"]


def test_rows_that_stay_after_an_erasure_are_not_shuffled(spark, scratch, monkeypatch):
    """Made-up people. Only rows that may have to go are compared with the identifiers, apart from the others."""
    rows = spark.createDataFrame([(f"u{i}", f"p{i}", "d") for i in range(20)], "uuid string, userid string, dt string")
    rows = rows.selectExpr("*", *[f"string(null) AS {kind}" for kind in ("imei", "mac", "idfa", "androidid", "openudid")])
    path, replace, plans = f"{scratch}/ods", tables.replace_days, []

    def replace_days(df, target, *args, **kwargs):
        if target == path:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return replace(df, target, *args, **kwargs)

    tables.replace_table(rows, path, "dt")
    monkeypatch.setattr(tables, "replace_days", replace_days)
    monkeypatch.setattr(privacy, "identity_groups", lambda _: rows.selectExpr("'userid' AS id_kind", "userid AS id_value", "userid AS group_id"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # as if many people had asked
    try:
        privacy.erase_people(spark, rows.where("userid = 'p3'"), rows, {path: "dt"}, f"{scratch}/log")
    finally:
        spark.conf.set(limit, before)
    assert len(plans) == 1 and plans[0].index("Union") < plans[0].index("Join LeftAnti")
    assert sorted(r["uuid"] for r in tables.read_table(spark, path).collect()) == sorted(f"u{i}" for i in range(20) if i != 3)


# ---------------------------------------------------------------- attribution


@pytest.mark.parametrize("stretch", [1, 7, 3600])
def test_last_before_matches_all_pairs(spark, stretch):
    rng = random.Random(stretch)
    rows = [(i, rng.choice(["hub", "hub", "a", None]), rng.choice([1, 1, 2, None]), rng.choice([None, *range(60)]), i % 9, rng.random() < 0.4) for i in range(300)]
    events = spark.createDataFrame(rows, "id int, device string, adv int, second long, order int, marked boolean")
    found = attribution.last_before(events, ["device", "adv"], ["id"], stretch).where("NOT marked").collect()
    expected = {}
    for i, device, adv, second, _, marked in rows:
        if not marked:
            known = None not in (device, adv, second)
            before = [(r[3], r[4], r[0]) for r in rows if known and r[5] and r[1] == device and r[2] == adv and r[3] is not None and r[3] <= second]
            expected[i] = max(before, default=None)
    assert len(found) == len(expected)
    for r in found:
        last = r["last"] and (r["last"]["second"], r["last"]["order"])
        assert last == (expected[r["id"]] and expected[r["id"]][:2])
