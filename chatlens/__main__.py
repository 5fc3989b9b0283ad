"""Command line for the three deployment jobs.

    python -m chatlens ingest  --records exports.parquet --topic /lake/chat/topic
    python -m chatlens process --topic /lake/chat/topic --output /lake/chat/out \\
                               --stop-words stop.txt [--once]
    python -m chatlens report  --output /lake/chat/out --members members.csv

On a cluster, run ``spark-submit chatlens/__main__.py ...`` with the package
shipped.  ``ingest`` reads an export record table (``export_id, record_no,
record``) or, with ``--csv``, raw export CSV files.  ``process`` keeps the three tables current; ``--once``
processes what is available and stops.  ``report`` prints the dashboard reports.
"""

from __future__ import annotations

import argparse
import json

from chatlens.operators.reports import dashboard_reports
from chatlens.plans.ingest import ingest_export_files, ingest_exports
from chatlens.session import build_session
from chatlens.sources.members import read_members
from chatlens.sources.stop_words import default_stop_words, read_stop_word_file
from chatlens.streaming.pipeline import StreamSettings, read_tables, run_counts
from chatlens.streaming.running_counts import WATERMARK_DELAY
from chatlens.streaming.sinks import KEEP_VERSIONS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chatlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="validate exports and publish envelopes")
    ingest.add_argument("--records", required=True, help="export record table, or CSV files with --csv")
    ingest.add_argument("--csv", action="store_true", help="--records points at export CSV files")
    ingest.add_argument("--topic", required=True, help="envelope folder, or Kafka topic with --kafka")
    ingest.add_argument("--kafka", default=None, help="Kafka bootstrap servers")
    ingest.add_argument("--partitions", type=int, default=None)

    process = sub.add_parser("process", help="keep the three running counts current")
    process.add_argument("--topic", required=True)
    process.add_argument("--kafka", default=None, help="Kafka bootstrap servers")
    process.add_argument("--output", required=True)
    process.add_argument("--stop-words", default=None, help="stop-list file (default: Spark's French list)")
    process.add_argument("--table-format", default="parquet", choices=["parquet", "delta"])
    process.add_argument("--once", action="store_true", help="process what is available, then stop")
    process.add_argument("--trigger", default="5 seconds")
    process.add_argument("--keep-versions", type=int, default=KEEP_VERSIONS,
                         help="versions of each Parquet table that stay readable")
    process.add_argument("--watermark-delay", default=WATERMARK_DELAY)
    process.add_argument("--state-partitions", type=int, default=None)
    process.add_argument("--max-files-per-trigger", type=int, default=None)
    process.add_argument("--max-offsets-per-trigger", type=int, default=None)

    report = sub.add_parser("report", help="print the dashboard reports")
    report.add_argument("--output", required=True)
    report.add_argument("--members", default=None, help="';'-separated member directory file")
    report.add_argument("--year", default=None, help="year of the monthly report; by default the latest with messages")
    report.add_argument("--table-format", default="parquet", choices=["parquet", "delta"])
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.command == "ingest":
        fmt = "kafka" if args.kafka else "parquet"
        options = {"kafka.bootstrap.servers": args.kafka} if args.kafka else None
        if args.csv:
            report = ingest_export_files(spark, args.records, args.topic, fmt, args.partitions,
                                         options=options)
        else:
            records = spark.read.parquet(args.records)
            report = ingest_exports(records, args.topic, fmt, args.partitions, options)
        print(json.dumps(report))
    elif args.command == "process":
        stops = read_stop_word_file(spark, args.stop_words) if args.stop_words else \
            default_stop_words(spark)
        settings = StreamSettings(
            source=args.topic, output=args.output, fmt="kafka" if args.kafka else "parquet",
            table_format=args.table_format, trigger_interval=args.trigger, available_now=args.once,
            max_files_per_trigger=args.max_files_per_trigger,
            max_offsets_per_trigger=args.max_offsets_per_trigger,
            state_partitions=args.state_partitions, keep_versions=args.keep_versions, delay=args.watermark_delay,
            source_options={"kafka.bootstrap.servers": args.kafka} if args.kafka else {})
        run_counts(spark, settings, stops)
    else:
        tables = read_tables(spark, args.output, args.table_format)
        members = read_members(spark, args.members) if args.members else \
            spark.createDataFrame([], "member_id string, member_name string, nickname string, "
                                      "joined_at string, roles string")
        dashboard_reports(tables["word_counts"], tables["user_stats"], tables["monthly_counts"],
                          members, args.year).orderBy("report", "rank").show(50, truncate=False)


if __name__ == "__main__":
    main()
