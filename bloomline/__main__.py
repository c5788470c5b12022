"""Command line: run a job or write a report.

    python -m bloomline report NAME --tables DIR --out PATH
    python -m bloomline process --url URL --table TABLE --lake PATH [--partitions 4]
                                [--user NAME --password-env VARIABLE --driver CLASS]
                                [--bounds COLUMN LOWER UPPER PARTS]
    python -m bloomline csv-to-lake --csv PATH --lake PATH
    python -m bloomline train --tables DIR --lake PATH --store PATH --catalog PATH [--model NAME]
    python -m bloomline retrain --tables DIR --keep FOLDER [--model NAME]
    python -m bloomline collect --tables DIR --url URL [--table NAME]
    python -m bloomline score-stream --tables DIR --source DIR --sink PATH --checkpoint PATH
                                     [--model NAME --version N]

Run it with spark-submit on a cluster (ship the package with --py-files);
with plain ``python`` it starts a local session.
"""

from __future__ import annotations

import argparse
import os
import sys

from .plans import jobs, model_reports, request_reports, table_reports
from .schema import DEFAULT_MODEL, DEFAULT_VERSION

REPORT_MODULES = (table_reports, model_reports, request_reports)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bloomline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="compute a report over a folder of tables and write it as Parquet")
    r.add_argument("name")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)

    p = sub.add_parser("process", help="staging table (JDBC) to clean lake Parquet")
    p.add_argument("--url", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--partitions", type=int, default=4)
    p.add_argument("--user")
    p.add_argument("--password-env", metavar="NAME", help="environment variable that holds the password")
    p.add_argument("--driver", help="class of the JDBC driver")
    p.add_argument("--bounds", nargs=4, metavar=("COLUMN", "LOWER", "UPPER", "PARTS"),
                   help="read the table in PARTS ranges of COLUMN at once")

    c =sub.add_parser("csv-to-lake", help="hand-kept CSV export to label-encoded lake Parquet")
    c.add_argument("--csv", required=True)
    c.add_argument("--lake", required=True)

    t = sub.add_parser("train", help="train a new version on the lake and store it")
    t.add_argument("--tables", required=True)
    t.add_argument("--lake", required=True)
    t.add_argument("--store", required=True)
    t.add_argument("--catalog", required=True)
    t.add_argument("--model", default=DEFAULT_MODEL)

    d = sub.add_parser("retrain", help="the daily chain over a folder of tables; run it again to go on after a stop")
    d.add_argument("--tables", required=True)
    d.add_argument("--keep", required=True, metavar="FOLDER", help="where the chain keeps its tables from day to day")
    d.add_argument("--model", default=DEFAULT_MODEL)

    g = sub.add_parser("collect", help="feature and label tables joined into the staging table (JDBC)")
    g.add_argument("--tables", required=True)
    g.add_argument("--url", required=True)
    g.add_argument("--table", default=jobs.STAGING_TABLE)

    s = sub.add_parser("score-stream", help="score request log files as they arrive")
    s.add_argument("--tables", required=True)
    s.add_argument("--source", required=True)
    s.add_argument("--sink", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--model", default=DEFAULT_MODEL)
    s.add_argument("--version", type=int, default=DEFAULT_VERSION)

    args = parser.parse_args(argv)
    from .session import build_session
    from .tables import read_table

    spark = build_session()
    if args.command == "report":
        _report(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "process":
        login = {"user": args.user, "driver": args.driver,
                 "password": os.environ[args.password_env] if args.password_env else None}
        jobs.processing_job(spark, args.url, args.table, args.lake, args.partitions, args.bounds,
                            **{k: v for k, v in login.items() if v is not None})
    elif args.command == "csv-to-lake":
        jobs.csv_to_lake_job(spark, args.csv, args.lake)
    elif args.command == "train":
        _, acc = jobs.training_job(spark, args.lake, read_table(spark, args.tables, "model_weights"),
                                   read_table(spark, args.tables, "model_catalog"), args.store, args.catalog,
                                   args.model)
        print(f"held-out accuracy {acc}")
    elif args.command == "retrain":
        jobs.retrain_job(spark, args.tables, model=args.model, keep=args.keep).show(truncate=False)
    elif args.command == "collect":
        jobs.collection_job(spark, read_table(spark, args.tables, "specimen_features"),
                            read_table(spark, args.tables, "specimen_targets"), args.url, args.table)
    elif args.command == "score-stream":
        from .operators.models import fetch_network
        from .streaming.jobs import score_stream

        net = fetch_network(read_table(spark, args.tables, "model_weights"), args.model, args.version)
        score_stream(spark, args.source, net, args.sink, args.checkpoint, available_now=False).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
