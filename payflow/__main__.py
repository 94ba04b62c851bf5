"""Command line: run the jobs with spark-submit or ``python -m payflow``.

    python -m payflow screen   --raw RAW.parquet --lake LAKE      (or --raw LANDING --csv)
    python -m payflow create   --warehouse WAREHOUSE
    python -m payflow load     --lake LAKE --warehouse WAREHOUSE
    python -m payflow stream   --landing LANDING --lake LAKE --checkpoint CKPT [--interval 60s] [--flat]
                               [--files-per-trigger N]
    python -m payflow compact  --lake LAKE --to NEW_LAKE
    python -m payflow query    NAME --data DATA_DIR --out OUT.parquet

``screen`` and ``stream`` take the screening thresholds as ``--amount-threshold``,
``--attempt-threshold`` and ``--frequency-threshold``.
"""

from __future__ import annotations

import argparse

from payflow.functions.rules import DEFAULT_RULES, FraudRules
from payflow.plans import catalog
from payflow.plans.compaction import compact_zones
from payflow.plans.zones import Lake, load_new_batches, screen_batches
from payflow.session import build_session
from payflow.sources.lake import read_landed_csv, read_raw_batches
from payflow.operators import warehouse


def add_thresholds(parser: argparse.ArgumentParser) -> None:
    """Options for the thresholds of the screening rules."""
    parser.add_argument("--amount-threshold", type=float, default=DEFAULT_RULES.amount_threshold)
    parser.add_argument("--attempt-threshold", type=int, default=DEFAULT_RULES.attempt_threshold)
    parser.add_argument("--frequency-threshold", type=int, default=DEFAULT_RULES.frequency_threshold)


def rules_of(args: argparse.Namespace) -> FraudRules:
    return FraudRules(args.amount_threshold, args.attempt_threshold, args.frequency_threshold)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="payflow")
    parser.add_argument("--master", default=None, help="Spark master; spark-submit sets it")
    sub = parser.add_subparsers(dest="command", required=True)
    s = sub.add_parser("screen", help="clean, screen and route landed lines to the lake zones")
    s.add_argument("--raw", required=True,
                   help="landed lines as Parquet, or a folder of landed CSV files with --csv")
    s.add_argument("--csv", action="store_true",
                   help="read one 25-column CSV file per batch (transactions_<arrival>.csv)")
    s.add_argument("--lake", required=True)
    add_thresholds(s)
    cr = sub.add_parser("create", help="create the empty tables of a warehouse; existing ones are kept")
    cr.add_argument("--warehouse", required=True)
    ld = sub.add_parser("load", help="load the processed zone into the warehouse")
    ld.add_argument("--lake", required=True)
    ld.add_argument("--warehouse", required=True)
    st = sub.add_parser("stream", help="screen landed CSV batch files continuously")
    st.add_argument("--landing", required=True)
    st.add_argument("--lake", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--warehouse", default=None)
    st.add_argument("--interval", default=None, help="poll interval; omit to run until caught up")
    st.add_argument("--flat", action="store_true",
                    help="landing holds one CSV file per batch instead of batch folders")
    st.add_argument("--files-per-trigger", type=int, default=None,
                    help="most files in a micro-batch, so that a first start works through a backlog in steps")
    add_thresholds(st)
    cp = sub.add_parser("compact", help="merge the small files of a lake's zones into a new lake")
    cp.add_argument("--lake", required=True)
    cp.add_argument("--to", required=True)
    q = sub.add_parser("query", help="run a named query and write its result as Parquet")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "screen":
        raw = read_landed_csv(spark, args.raw) if args.csv else read_raw_batches(spark, args.raw)
        screen_batches(raw, Lake(args.lake), rules_of(args))
    elif args.command == "create":
        warehouse.create_star_schema(spark, args.warehouse)
    elif args.command == "load":
        load_new_batches(spark, Lake(args.lake), args.warehouse)
    elif args.command == "stream":
        from payflow.streaming.ingest import StreamTargets, start_ingest_stream
        targets = StreamTargets(Lake(args.lake), args.checkpoint, args.warehouse)
        start_ingest_stream(spark, args.landing, targets, rules_of(args), available_now=args.interval is None,
                            interval=args.interval or "60 seconds", max_files_per_trigger=args.files_per_trigger,
                            flat=args.flat).awaitTermination()
    elif args.command == "compact":
        compact_zones(spark, Lake(args.lake), Lake(args.to))
    elif args.command == "query":
        getattr(catalog, args.name)(spark, args.data).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
