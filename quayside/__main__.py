"""Command line: refresh a lake, land a live topic, or run one named job and print its rows.

    python -m quayside refresh --landing /landing --lake hdfs:///lake/harbour --as-of 2026-03-01
    python -m quayside refresh --raw hdfs:///lake/raw --lake hdfs:///lake/harbour
    python -m quayside reset --lake hdfs:///lake/harbour [--table dim_weather]
    python -m quayside land port --broker broker:9092 --raw hdfs:///lake/raw [--drain]
    python -m quayside run delay_by_weather --landing /landing [--limit 50]
    python -m quayside run delay_by_weather --lake hdfs:///lake/harbour
    python -m quayside list
"""

from __future__ import annotations

import argparse
import json
import posixpath

from quayside.operators.summaries import DAY_TABLES
from quayside.plans import feeds, harbour, refresh, runs
from quayside.session import build_session
from quayside.streaming import landing


def jobs() -> dict:
    """Every runnable job by name: `run_<name>(spark, folder)` in the job modules."""
    found = {}
    for module in (runs, feeds, harbour):
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quayside")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="clean both feeds and load the star into a lake")
    r.add_argument("--landing", help="folder of landed tables (<name>.parquet); all its feeds are loaded")
    r.add_argument("--raw", help="raw zone: historical/<feed> as JSON lines, realtime/<feed> as the streams land it")
    r.add_argument("--lake", required=True, help="lake root on shared storage")
    r.add_argument("--as-of", default=None, help="load time (ISO); now when omitted")
    r.add_argument("--daily", action="append", default=[], choices=[*DAY_TABLES], help="daily figures to keep beside the facts from now on (repeatable)")
    r.add_argument("--vessel-history", action="store_true", help="keep vessels as they were over time from now on")
    e = sub.add_parser("reset", help="empty the star's tables; the next refresh fills them again")
    e.add_argument("--lake", required=True, help="lake root on shared storage")
    e.add_argument("--table", action="append", help="table to empty (repeatable); all when omitted")
    t = sub.add_parser("land", help="land a live topic in the raw zone")
    t.add_argument("feed", choices=["port", "weather"])
    t.add_argument("--broker", required=True, help="bootstrap servers")
    t.add_argument("--raw", required=True, help="raw zone to land in")
    t.add_argument("--drain", action="store_true", help="stop once the backlog is landed")
    q = sub.add_parser("run", help="run one job over a folder of landed tables")
    q.add_argument("name")
    source = q.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="folder of landed tables")
    source.add_argument("--lake", help="root of a refreshed lake; dashboard questions are answered from it")
    q.add_argument("--limit", type=int, default=20, help="rows to print (the job itself is not capped)")
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)
    if args.command == "refresh" and not (args.landing or args.raw):
        parser.error("refresh needs --landing, --raw or both")

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = build_session()
    if args.command == "refresh":
        counts = feeds.refresh_from(spark, refresh.Lake(args.lake), args.landing, args.raw, args.as_of,
                                    daily=args.daily, vessel_history=args.vessel_history)
        print(json.dumps({feed: c.counts for feed, c in counts.items()}))
        return 0
    if args.command == "reset":
        refresh.reset_warehouse(spark, refresh.Lake(args.lake), args.table).show(truncate=False)
        return 0
    if args.command == "land":
        land = {"port": landing.land_port_topic, "weather": landing.land_weather_topic}[args.feed]
        land(spark, posixpath.join(args.raw, "realtime", args.feed), posixpath.join(args.raw, "_checkpoints", args.feed),
             kafka={"kafka.bootstrap.servers": args.broker}, drain=args.drain).awaitTermination()
        return 0
    df = jobs()[args.name](spark, args.lake or args.landing)
    df.show(args.limit, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
