"""Command line: run the layer jobs or any report query.

    python -m layerkit pipeline --tables DIR --root URI [--run-date D] [--keep-history]
    python -m layerkit live --url URL --root URI [--max-records N] [--parallelism P]
    python -m layerkit query NAME --tables DIR [--out URI] [--show N]

``pipeline`` lands every captured fetch run under ``--root`` and builds the
clean, aggregate and quality layers; ``live`` fetches a paged API into the raw
layer; ``query`` runs one report query by name and shows or stores it.
Run it with ``spark-submit`` or any Python that can start a Spark session.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import json

QUERY_MODULES = (
    "layerkit.plans.reports",
    "layerkit.plans.api_reports",
    "layerkit.plans.history_reports",
    "layerkit.plans.layers",
    "layerkit.streaming.jobs",
)


def find_query(name: str):
    for mod in QUERY_MODULES:
        fn = getattr(importlib.import_module(mod), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="layerkit")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("pipeline", help="land captured runs and build all layers")
    p.add_argument("--tables", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--run-date", default=None)
    p.add_argument("--keep-history", action="store_true")
    lv = sub.add_parser("live", help="fetch a paged API into the raw layer")
    lv.add_argument("--url", required=True)
    lv.add_argument("--root", required=True)
    lv.add_argument("--max-records", type=int, default=1000)
    lv.add_argument("--parallelism", type=int, default=4)
    q = sub.add_parser("query", help="run one report query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", default=None)
    q.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from layerkit.operators import paging
    from layerkit.plans import layers, presets

    spark = SparkSession.builder.appName(f"layerkit-{args.command}").getOrCreate()
    if args.command == "pipeline":
        run_date = dt.date.fromisoformat(args.run_date) if args.run_date else dt.datetime.now(dt.timezone.utc).date()
        lk = layers.Layers.under(args.root)
        batch = paging.raw_records(presets.responses(spark, args.tables), presets.runs(spark, args.tables))
        print(json.dumps(layers.run_pipeline(spark, batch, lk, run_date, args.keep_history)))
    elif args.command == "live":
        lk = layers.Layers.under(args.root)
        n = layers.live_ingest(spark, args.url, lk.bronze, max_records=args.max_records, parallelism=args.parallelism)
        print(json.dumps({"raw": n}))
    else:
        df = find_query(args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
