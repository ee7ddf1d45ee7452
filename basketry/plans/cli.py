"""Batch entry points for scheduled runs.

    python -m basketry spender-report   --data-dir DIR
    python -m basketry total-extremes   --data-dir DIR
    python -m basketry seed-and-degrade --table PATH --country-names PATH [-n N] [--seed S] --confirm
    python -m basketry ingest           --table PATH --batches PATH --quarantine PATH
    python -m basketry append           --table PATH --batches PATH --batch-id B
    python -m basketry upsert           --table PATH --batches PATH --batch-id B
    python -m basketry log-batch        --table PATH --log DIR --batches PATH --batch-id B
    python -m basketry overwrite        --table PATH --source PATH --confirm
    python -m basketry degrade          --table PATH --requests PATH --confirm
    python -m basketry partition        --source PATH --table PATH --confirm
    python -m basketry stream-upserts   --source DIR --log DIR --checkpoint DIR
    python -m basketry write-current    --table PATH --log DIR --target PATH --confirm

Tables are addressed by location and format (``--format``, default parquet).
Reports print their rows as JSON lines; jobs print the final row count.
"""

from __future__ import annotations

import argparse
import json
import logging

from basketry.plans import jobs, reports
from basketry.schema import (
    BLANK_REQUESTS_SCHEMA,
    COUNTRY_NAMES_SCHEMA,
    HISTORY_BATCHES_SCHEMA,
    USER_HISTORY_SCHEMA,
)
from basketry.session import build_session
from basketry.sources.tables import read_table
from basketry.streaming import upserts


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="basketry")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("spender-report", "total-extremes"):
        s = sub.add_parser(name)
        s.add_argument("--data-dir", required=True)
    s = sub.add_parser("seed-and-degrade")
    s.add_argument("--table", required=True)
    s.add_argument("--country-names", required=True)
    s.add_argument("-n", type=int, default=20000)
    s.add_argument("--seed", type=int, default=0)
    s.add_argument("--confirm", action="store_true")
    s = sub.add_parser("ingest")
    s.add_argument("--table", required=True)
    s.add_argument("--batches", required=True)
    s.add_argument("--quarantine", required=True)
    s = sub.add_parser("degrade")
    s.add_argument("--table", required=True)
    s.add_argument("--requests", required=True)
    s.add_argument("--confirm", action="store_true")
    for name in ("append", "upsert", "log-batch"):
        s = sub.add_parser(name)
        if name == "log-batch":
            s.add_argument("--log", required=True)
        s.add_argument("--table", required=True)
        s.add_argument("--batches", required=True)
        s.add_argument("--batch-id", type=int, required=True)
    for name in ("partition", "overwrite", "cluster"):
        s = sub.add_parser(name)
        if name == "cluster":
            s.add_argument("--by", default="id,age", help="numeric columns that filters use")
        s.add_argument("--source", required=True)
        s.add_argument("--table", required=True)
        s.add_argument("--confirm", action="store_true")
    s = sub.add_parser("stream-upserts")
    s.add_argument("--source", required=True)
    s.add_argument("--log", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--continuous", action="store_true")
    s = sub.add_parser("write-current")
    s.add_argument("--table", required=True)
    s.add_argument("--log", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--confirm", action="store_true")
    for s in sub.choices.values():
        s.add_argument("--format", default="parquet")
        s.add_argument("--master", default=None)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(f"basketry-{args.job}", master=args.master)
    fmt = args.format
    if args.job in ("spender-report", "total-extremes"):
        run = reports.five_country_spender_report if args.job == "spender-report" else (
            reports.five_country_total_extremes
        )
        for row in run(spark, args.data_dir).collect():
            print(json.dumps(row.asDict(), default=str))
        return 0
    if args.job == "stream-upserts":
        query = upserts.run_upserts(
            spark, args.source, args.log, args.checkpoint, available_now=not args.continuous
        )
        query.awaitTermination()
        print(json.dumps({"stopped": query.id}))
        return 0
    if args.job == "seed-and-degrade":
        names = read_table(spark, args.country_names, COUNTRY_NAMES_SCHEMA, fmt)
        out = jobs.seed_and_degrade(
            spark, args.table, names, n=args.n, seed=args.seed, confirm=args.confirm, fmt=fmt
        )
    elif args.job == "ingest":
        batches = read_table(spark, args.batches, HISTORY_BATCHES_SCHEMA, fmt)
        out = jobs.ingest_history_batches(spark, args.table, batches, args.quarantine, fmt=fmt)
    elif args.job in ("append", "upsert"):
        batches = read_table(spark, args.batches, HISTORY_BATCHES_SCHEMA, fmt)
        run = jobs.append_history_rows if args.job == "append" else jobs.upsert_history_batch
        out = run(spark, args.table, batches, args.batch_id, fmt)
    elif args.job == "log-batch":
        batches = read_table(spark, args.batches, HISTORY_BATCHES_SCHEMA, fmt)
        out = jobs.log_history_batch(spark, args.table, args.log, batches, args.batch_id, fmt)
    elif args.job == "write-current":
        out = jobs.write_current_table(spark, args.table, args.log, args.target, confirm=args.confirm, fmt=fmt)
    elif args.job == "overwrite":
        source = read_table(spark, args.source, USER_HISTORY_SCHEMA, fmt)
        out = jobs.overwrite_history_table(spark, args.table, source, confirm=args.confirm, fmt=fmt)
    elif args.job == "cluster":
        source = read_table(spark, args.source, USER_HISTORY_SCHEMA, fmt)
        out = jobs.cluster_user_history(spark, source, args.table, args.by.split(","), confirm=args.confirm, fmt=fmt)
    elif args.job == "degrade":
        requests = read_table(spark, args.requests, BLANK_REQUESTS_SCHEMA, fmt)
        out = jobs.degrade_by_requests(spark, args.table, requests, confirm=args.confirm, fmt=fmt)
    else:
        source = read_table(spark, args.source, USER_HISTORY_SCHEMA, fmt)
        out = jobs.partition_history_by_country(spark, source, args.table, confirm=args.confirm, fmt=fmt)
    print(json.dumps({"rows": out.count()}))
    return 0
