"""Command-line interface: ``python -m siftwell <command> --help``.

Each command is a library function. Flags are generated from its parameters and help text from its docstring, which
keeps the CLI in sync with the library. A DataFrame parameter becomes a flag that takes an input path.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import UTC, date, datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftwell import plans
from siftwell.hours import HourRange
from siftwell.jobs import (
    archive,
    discovery,
    logs,
    messages,
    registry,
    replay,
    scores,
    words,
)
from siftwell.models import anomalies, classifier, clusters, forecast, templates
from siftwell.operators import logs as log_reports
from siftwell.operators import messages as message_reports
from siftwell.operators import ratings, services, trends
from siftwell.operators import scores as score_reports
from siftwell.operators.archive import audit_days
from siftwell.operators.lateness import lateness_profile
from siftwell.operators.registry import drift
from siftwell.session import build_session
from siftwell.sources.archive import ReviewArchive
from siftwell.sources.category_lists import REGISTRY_PREFIX, CategoryLists
from siftwell.sources.files import file_writer
from siftwell.sources.log_tree import ServiceFolders, read_log_tree, stream_log_tree
from siftwell.sources.rejects import read_rejected_lines
from siftwell.sources.table import name_table, read_table, superseded_paths
from siftwell.sources.text import read_numbered_lines, stream_lines
from siftwell.sources.topic import read_messages, stream_messages
from siftwell.streaming import logs as log_streams
from siftwell.streaming import reviews as review_streams
from siftwell.streaming import words as word_streams
from siftwell.streaming.runner import Run, monitor_query

JOBS = {
    "score-hour": scores.load_hour,
    "catch-up-scores": scores.catch_up,
    "rescore-days": scores.rescore_days,
    "replace-hours": scores.replace_hours,
    "merge-reviews": scores.merge_reviews,
    "repair-scores": scores.repair,
    "compact-archive": archive.compact,
    "unify-archive-types": archive.unify_types,
    "dedupe-archive": archive.deduplicate,
    "republish-reviews": messages.republish,
    "quarantine-messages": messages.quarantine_rejects,
    "backfill-window-stats": messages.backfill_window_stats,
    "discover-categories": discovery.list_categories,
    "merge-categories": registry.merge_staged,
    "merge-all-categories": registry.merge_all_staged,
    "update-categories": registry.update_hourly,
    "filter-logs": logs.filter_category,
    "route-logs": logs.route_hour,
    "backfill-logs": logs.backfill,
    "quarantine-logs": logs.quarantine,
    "replay-quarantine": replay.replay_quarantine,
    "read-rejects": read_rejected_lines,
    "dedupe-logs": logs.deduplicate,
    "load-log-table": logs.load_table,
    "count-words": words.write_word_counts,
    "name-table": name_table,
    "read-table": read_table,
    "list-superseded": superseded_paths,
}

STREAMS = {
    "reviews": review_streams.start_review_job,
    "closed-windows": review_streams.start_closed_windows,
    "punctual-stats": review_streams.start_punctual_stats,
    "distinct-messages": review_streams.start_distinct_messages,
    "hourly-scores": review_streams.start_hourly_scores,
    "sliding-stats": review_streams.start_sliding_stats,
    "sessions": review_streams.start_sessions,
    "score-alerts": review_streams.start_score_alerts,
    "route-logs": log_streams.start_routing,
    "registry": log_streams.start_registry,
    "error-counts": log_streams.start_error_counts,
    "word-totals": word_streams.start_word_totals,
}

REPORTS = {
    "hourly-scores": score_reports.scores_by_post_hour,
    "url-totals": score_reports.totals_and_counts,
    "missing-hours": score_reports.missing_hours,
    "stale-hours": score_reports.stale_hours,
    "score-rollup": score_reports.roll_up_scores,
    "archive-audit": audit_days,
    "reconcile-clocks": message_reports.reconcile_clocks,
    "repeat-rates": message_reports.repeat_rates,
    "lateness": lateness_profile,
    "delays": message_reports.delay_quantiles,
    "top-urls": trends.top_urls_per_hour,
    "rolling-scores": trends.rolling_scores,
    "bursts": trends.review_bursts,
    "score-movers": trends.score_movers,
    "distinct-urls": trends.distinct_urls,
    "leaderboard": ratings.leaderboard,
    "site-scores": ratings.site_scores,
    "url-summary": ratings.url_summary,
    "score-distribution": ratings.score_distribution,
    "robust-scores": ratings.robust_scores,
    "rating-clusters": clusters.cluster_urls,
    "forecast": forecast.forecast_volume,
    "status-counts": log_reports.hourly_status_counts,
    "routing-audit": log_reports.audit_routing,
    "recovered-categories": log_reports.recover_categories,
    "label-census": log_reports.label_census,
    "export-lag": log_reports.export_lag,
    "log-sample": log_reports.sample_per_category,
    "registry-drift": drift,
    "service-health": services.hourly_health,
    "incidents": services.incidents,
    "silences": services.silences,
    "releases": services.releases,
    "release-templates": services.template_changes,
    "request-latency": services.request_latency,
    "error-correlation": services.error_correlation,
    "error-patterns": services.error_patterns,
    "distinctive-words": services.distinctive_words,
    "predicted-categories": classifier.predict_categories,
    "templates": templates.assign_templates,
    "anomalies": anomalies.score_hours,
}


def _archived_reviews(spark: SparkSession, root: str) -> DataFrame:
    return (
        ReviewArchive(spark, root)
        .read_by_window()
        .withColumn("file_path", F.concat_ws("/", "day", "slot"))
    )


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    category_lists = CategoryLists(spark, folder)
    return category_lists.read(category_lists.files(REGISTRY_PREFIX))


# Maps each DataFrame parameter name to (flag metavar, batch reader, streaming reader).
_INPUTS = {
    "messages": ("TOPIC", read_messages, stream_messages),
    "deliveries": (
        "TOPIC",
        lambda spark, topic: message_reports.parse_reviews(read_messages(spark, topic)),
        None,
    ),
    "reviews": ("ARCHIVE_ROOT", _archived_reviews, None),
    "scores": ("TABLE", read_table, None),
    "lines": ("PATTERN", read_numbered_lines, stream_lines),
    "export": ("LOG_ROOT", read_log_tree, stream_log_tree),
    "routed": (
        "OUTPUT_ROOT",
        lambda spark, root: ServiceFolders(spark, root).read(),
        None,
    ),
    "known": ("STAGING_FOLDER", _registry, None),
}


def get_snapshot_queries() -> dict[str, Callable]:
    """Return the query functions in ``siftwell.plans``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and name[0] != "_"
        and "folder" in get_parameters(function)
    }


def get_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(function).parameters)


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _default_options(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.default is parameter.empty:
        return {"required": True}
    hide_default = parameter.default is None or parameter.default is False
    return {
        "default": parameter.default,
        "help": None if hide_default else "default: %(default)s",
    }


def _type_options(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is DataFrame:
        return {"metavar": _INPUTS[parameter.name][0]}
    if param_type is HourRange:
        return {"type": _utc_time, "nargs": 2, "metavar": ("FROM", "UNTIL")}
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Literal:
        return {"choices": get_args(param_type)}
    if get_origin(param_type) is Sequence:
        return {"nargs": "+", "type": get_args(param_type)[0]}
    return {
        "type": {datetime: _utc_time, date: date.fromisoformat}.get(
            param_type, param_type
        )
    }


def _add_commands(
    parser: argparse.ArgumentParser, commands: dict[str, Callable]
) -> Any:
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in commands.items():
        docstring = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(function=function, save=None, show=20)
        for parameter in get_parameters(function).values():
            if parameter.name == "run":
                command.add_argument(
                    "--checkpoint",
                    required=True,
                    help="folder for the stream's progress",
                )
                command.add_argument(
                    "--interval",
                    help="such as '1 minute'; without it, stop when input runs out",
                )
                command.add_argument(
                    "--batch-limit",
                    type=int,
                    help="the most files or Kafka records in a batch",
                )
            elif parameter.name not in ("spark", "retire"):
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag, **_default_options(parameter), **_type_options(parameter)
                )
        return_type = inspect.signature(function).return_annotation
        if return_type is DataFrame or is_dataclass(return_type):
            command.add_argument(
                "--save", metavar="FOLDER", help="write the resulting rows as Parquet"
            )
            command.add_argument(
                "--show",
                metavar="ROWS",
                type=int,
                help="otherwise, print this many (20)",
            )
    return subparsers


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "siftwell", description="Spark jobs for service logs, reviews and text."
    )
    subparsers = _add_commands(parser, JOBS)
    _add_commands(
        subparsers.add_parser("stream", help="Start a streaming job."), STREAMS
    )
    _add_commands(
        subparsers.add_parser("report", help="Compute a report from live data."),
        REPORTS,
    )
    _add_commands(
        subparsers.add_parser("snapshot", help="Run a query on a snapshot."),
        get_snapshot_queries(),
    )
    return parser


def _print_lines(items: Sequence) -> None:
    for item in items:
        print(item)


def _resolve_arguments(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    parameters = get_parameters(args.function)

    def resolve_argument(name: str) -> Any:
        match name, getattr(args, name, None):
            case "spark", _:
                return spark
            case "retire", _:
                return _print_lines
            case "run", _:
                return Run(args.checkpoint, args.interval)
            case "hours", [start, end]:
                return HourRange(start, end)
            case _, str(path) if parameters[name].annotation in (
                DataFrame,
                DataFrame | None,
            ):
                _, read, stream = _INPUTS[name]
                return (
                    stream(spark, path, args.batch_limit)
                    if stream and "run" in parameters
                    else read(spark, path)
                )
            case _, value:
                return value

    return {name: resolve_argument(name) for name in parameters}


def _output_result(result: Any, args: argparse.Namespace) -> None:
    if isinstance(result, StreamingQuery):
        monitor_query(result)
    elif isinstance(result, DataFrame) and args.save:
        file_writer(result).parquet(args.save)
    elif isinstance(result, DataFrame):
        if args.show:
            result.show(args.show, truncate=100)
    elif is_dataclass(result):
        _output_result(
            next(
                getattr(result, field.name)
                for field in fields(result)
                if field.type is DataFrame
            ),
            args,
        )
    elif args.function is superseded_paths:
        _print_lines(result)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Metrics are logged to stderr; result rows and obsolete file paths are printed to stdout."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("siftwell").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    conf_key = "spark.sql.files.minPartitionNum"
    spark.conf.set(
        conf_key,
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism,
    )
    try:
        _output_result(args.function(**_resolve_arguments(spark, args)), args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"siftwell: {error}\n")
