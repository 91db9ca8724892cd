"""Command-line interface. See `python -m tickscale --help`."""

import argparse
from collections.abc import Sequence

from tickscale.batch.backfill import backfill
from tickscale.batch.state_log import StateLog
from tickscale.batch.trend_archive import TrendArchive
from tickscale.plans.catalog import QUERIES
from tickscale.scales import DEFAULT_SCALES
from tickscale.session import build_session
from tickscale.sources.tables import MESSAGE_SCHEMA, TICK_SCHEMA
from tickscale.sources.topics import MAX_BATCH_BYTES, FolderTopics, KafkaTopics, Topics
from tickscale.streaming import application, feed_jobs, quote_jobs
from tickscale.streaming.settings import StreamSettings

_KAFKA_PREFIX = "kafka://"

# Streaming jobs, grouped by sink type: topics or files.
_PUBLISHING_JOBS = {
    "feeds": application.publish_feeds,
    "states": application.publish_states,
    "flips": application.publish_flips,
}
_FILE_SINK_JOBS = {
    "archive": quote_jobs.archive_quotes,
    "directional-changes": quote_jobs.append_directional_changes,
    "classic-events": quote_jobs.append_classic_events,
    "magnitude-alerts": quote_jobs.append_magnitude_alerts,
    "state-table": quote_jobs.maintain_state_table,
    "bars": quote_jobs.maintain_bars,
    "feed-health": quote_jobs.monitor_feed_health,
    "flip-table": feed_jobs.maintain_flip_table,
    "trend-board": feed_jobs.maintain_trend_board,
    "reversal-counts": feed_jobs.maintain_reversal_counts,
    "reversal-bursts": feed_jobs.maintain_reversal_bursts,
    "confirmations": feed_jobs.append_confirmations,
}
_NAMING_SETTINGS = (
    "application_id",
    "quote_topic",
    "state_topic",
    "event_topic",
    "reject_topic",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickscale",
        description="Multi-scale trend analytics. @FILE reads arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; else some rows are shown"
    )

    live_parser = add_command("live", _run_live_job)
    live_parser.add_argument("job", choices=[*_PUBLISHING_JOBS, *_FILE_SINK_JOBS])
    live_parser.add_argument(
        "--source", required=True, help="kafka://HOST:PORT or a folder of topics"
    )
    live_parser.add_argument(
        "--output", required=True, help="a folder, or Kafka for published feeds"
    )
    for name in _NAMING_SETTINGS:
        live_parser.add_argument(
            f"--{name.replace('_', '-')}", default=getattr(StreamSettings, name)
        )
    live_parser.add_argument(
        "--commit-interval-ms", type=int, default=StreamSettings.commit_interval_ms
    )
    live_parser.add_argument("--checkpoint-dir", help="default: spark.checkpoint.dir")
    live_parser.add_argument(
        "--key-splits",
        type=int,
        default=StreamSettings.key_splits,
        help="tasks per instrument",
    )
    live_parser.add_argument(
        "--max-batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="from folders; 0 for no limit",
    )
    live_parser.add_argument(
        "--skip-overtaken",
        action="store_true",
        help="go on past a message that is out of order",
    )
    live_parser.add_argument(
        "--kafka-option", action="append", default=[], metavar="NAME=VALUE"
    )
    live_parser.add_argument(
        "--saved-states", help="Parquet series states, as from overshoot_latest"
    )
    live_parser.add_argument(
        "--once", action="store_true", help="stop after catching up"
    )

    backfill_parser = add_command("backfill", _run_backfill)
    backfill_parser.add_argument(
        "--input", required=True, help="Parquet log of raw quotes"
    )
    backfill_parser.add_argument(
        "--output", required=True, help="folder for the feeds and rejected quotes"
    )

    update_parser = add_command("update", _run_update)
    update_parser.add_argument(
        "--input", required=True, help="Parquet ticks that are new in this run"
    )
    update_parser.add_argument(
        "--archive", required=True, help="folder of stored events and states"
    )
    update_parser.add_argument(
        "--run", required=True, type=int, help="this run's number, from 1"
    )

    prune_parser = add_command("prune", _run_pruning)
    prune_parser.add_argument(
        "--log", required=True, help="folder of a stored state log"
    )

    for subparser in (live_parser, backfill_parser, update_parser):
        subparser.add_argument(
            "--scales", nargs="+", type=float, default=DEFAULT_SCALES
        )
    for subparser in (live_parser, backfill_parser):
        subparser.add_argument(
            "--strict", action="store_true", help="stop on a bad message"
        )
    return parser


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query against a data folder."""
    result = QUERIES[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _create_topics(location: str, args: argparse.Namespace) -> Topics:
    if not location.startswith(_KAFKA_PREFIX):
        return FolderTopics(location, args.max_batch_bytes or None)
    options = dict(option.split("=", 1) for option in args.kafka_option)
    return KafkaTopics(location.removeprefix(_KAFKA_PREFIX), options)


def _run_live_job(args: argparse.Namespace) -> None:
    """Run a streaming job; `feeds` runs the full application."""
    if args.job in _FILE_SINK_JOBS and args.output.startswith(_KAFKA_PREFIX):
        raise SystemExit(f"{args.job} writes to a folder, not to Kafka")
    if args.saved_states and args.job != "directional-changes":
        raise SystemExit("only directional-changes can start from saved states")
    setting_names = (
        *_NAMING_SETTINGS,
        "scales",
        "commit_interval_ms",
        "checkpoint_dir",
        "key_splits",
    )
    setting_names += ("strict", "skip_overtaken")
    source = _create_topics(args.source, args)
    settings = StreamSettings(
        source, **{name: getattr(args, name) for name in setting_names}
    )
    spark = build_session(settings.application_id)
    if args.job in _PUBLISHING_JOBS:
        output = _create_topics(args.output, args)
        job = _PUBLISHING_JOBS[args.job](spark, settings, output)
    else:
        options = {"saved_states": args.saved_states} if args.saved_states else {}
        job = _FILE_SINK_JOBS[args.job](spark, settings, args.output, **options)
    if args.once:
        job.catch_up()
    else:
        job.run()


def _run_backfill(args: argparse.Namespace) -> None:
    """Backfill both feeds from a stored quote log, partitioned by day."""
    messages = build_session().read.schema(MESSAGE_SCHEMA).parquet(args.input)
    backfill(messages, args.scales, args.output, args.strict)


def _run_update(args: argparse.Namespace) -> None:
    """Incrementally update the stored events and states with new ticks."""
    spark = build_session()
    ticks = spark.read.schema(TICK_SCHEMA).parquet(args.input)
    TrendArchive(spark, args.archive).update(ticks, args.scales, args.run)


def _run_pruning(args: argparse.Namespace) -> None:
    """Prune a state log's older partitions to the first and last state of each trend."""
    StateLog(build_session(), args.log).prune()
