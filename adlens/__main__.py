"""Run one query from the command line: ``python -m adlens QUERY DATA_DIR [--out PATH]``."""

from __future__ import annotations

import argparse

from adlens.plans import analytics, audits, custom, identity, ingest, jobs, lookups, models, reports
from adlens.session import get_session
from adlens.streaming import jobs as streams

MODULES = [reports, lookups, audits, analytics, ingest, jobs, identity, models, custom, streams]


def find_query(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main() -> None:
    p = argparse.ArgumentParser(prog="adlens", description=__doc__)
    p.add_argument("query")
    p.add_argument("data_dir")
    p.add_argument("--out", help="write the result as Parquet here instead of printing it")
    p.add_argument("--master", default=None)
    a = p.parse_args()
    spark = get_session(a.master)
    df = find_query(a.query)(spark, a.data_dir)
    if a.out:
        df.write.parquet(a.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
