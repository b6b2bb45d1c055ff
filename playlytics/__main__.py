"""Command line: run a job, rerun one delivery, or ingest new feed files.

    python -m playlytics list
    python -m playlytics job top_stations /data/tables [--out /data/out/top_stations]
    python -m playlytics batch /data/tables /data/out 42 [--web /landing/web --mobile /landing/mobile]
    python -m playlytics ingest /data/tables /landing/web /landing/mobile /data/fact /data/checkpoints/ingest
    python -m playlytics intake /data/tables /landing/web /landing/mobile /data/store
"""

import argparse
import sys

from playlytics import catalog
from playlytics.plans import base, batch
from playlytics.session import build_session
from playlytics.sources import feeds
from playlytics.sources.tables import read_feed
from playlytics.streaming import ingest, intake


def main(argv=None) -> int:
    """Parse the command line and run it; returns the exit code."""
    parser = argparse.ArgumentParser(prog="playlytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    job = sub.add_parser("job", help="run one job and show or store its rows")
    job.add_argument("name", choices=sorted(catalog.JOBS))
    job.add_argument("tables")
    job.add_argument("--out", help="store the rows as Parquet here instead of showing them")
    job.add_argument("--show", type=int, default=20)
    run = sub.add_parser("batch", help="rebuild one delivery's fact partition and reports")
    run.add_argument("tables")
    run.add_argument("out")
    run.add_argument("batch_id", type=int)
    run.add_argument("--web", help="web XML files, plain or landed by delivery, to read instead of the stored web feed table")
    run.add_argument("--mobile", help="mobile CSV files, plain or landed by delivery, to read instead of the stored mobile feed table")
    feed = sub.add_parser("ingest", help="append enriched plays of newly landed feed files")
    feed.add_argument("tables")
    feed.add_argument("web")
    feed.add_argument("mobile")
    feed.add_argument("table")
    feed.add_argument("checkpoint")
    daily = sub.add_parser("intake", help="take in all plain feed files landed since the last run as the next delivery")
    daily.add_argument("tables")
    daily.add_argument("web")
    daily.add_argument("mobile")
    daily.add_argument("store")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(catalog.JOBS)))
        return 0
    spark = build_session(master=args.master)
    if args.command == "job":
        rows = catalog.JOBS[args.name](spark, args.tables)
        if args.out:
            rows.write.mode("overwrite").parquet(args.out)
        else:
            rows.show(args.show, truncate=False)
    elif args.command == "batch":
        t = args.tables
        web, mobile = read_feed(spark, t, "web"), read_feed(spark, t, "mobile")
        if args.web:
            web = feeds.of_delivery(feeds.read_web_xml(spark, args.web), args.batch_id)
        if args.mobile:
            mobile = feeds.of_delivery(feeds.read_mobile_csv(spark, args.mobile), args.batch_id)
        batch.run_batch(
            spark,
            web,
            mobile,
            base.songs(spark, t),
            base.stations(spark, t),
            base.subscriptions(spark, t),
            base.follow_pairs(spark, t),
            args.out,
            args.batch_id,
        ).show(60, truncate=False)
    elif args.command == "intake":
        lookups = (load(spark, args.tables) for load in (base.songs, base.stations, base.subscriptions, base.follow_pairs))
        taken = intake.take_new_files(spark, args.web, args.mobile, *lookups, args.store, base.lookup_sizes(spark, args.tables))
        print("deliveries taken in:", *taken or ["none"])
    else:
        t = args.tables
        ingest.start_ingest(
            spark, args.web, args.mobile, base.songs(spark, t), base.stations(spark, t), args.table, args.checkpoint
        ).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
