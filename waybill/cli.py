"""The command line: one command per job, for a scheduler to call."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.rules import ValidationOptions
from waybill.plans.catalog import register_lake
from waybill.plans.curate import curate_dates
from waybill.plans.daily import backfill, require_input, run_dates
from waybill.plans.journal import CURATE, HELD, LOAD, SUCCEEDED, VALIDATE, InputNotReady
from waybill.plans.lake import FOLDERS, Lake, StoredLayers, open_layers
from waybill.plans.layers import Layers
from waybill.plans.load import load_dates
from waybill.plans.recovery import repair_quarantine, replay_quarantine
from waybill.plans.upload import upload_dates
from waybill.plans.validate import validate_dates
from waybill.plans.views import register_views
from waybill.quality.gate import run_quality_gate
from waybill.registry import discover_runnables
from waybill.reports.publishing import REFUSED, publish_kpis
from waybill.session import build_session
from waybill.streaming import dispatch, ingestion, scan_feed, tracking

logger = logging.getLogger(__name__)

STREAMS = {
    "load-events": ingestion.EventLoader,
    "validate-events": ingestion.EventValidator,
    "shipment-facts": ingestion.LiveShipmentFacts,
    "scans": scan_feed.ScanFeed,
    "hourly-scans": scan_feed.HourlyScans,
    "failure-rate": scan_feed.FailureRate,
    "tracker": tracking.ShipmentTracker,
    "sessions": tracking.ScanSessions,
    "silence-alerts": tracking.SilenceAlerts,
    "dispatch": dispatch.OrderDispatch,
}

_MAX_DISPLAY_ROWS = 50
_STAR_SCHEMA_FOLDERS = ("processed", "curated", "control")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a date is refused, failed or unfinished.

    Unknown arguments, such as those that a job runner appends, are ignored with a warning.
    """
    args, unknown = _build_parser().parse_known_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if unknown:
        # Only their names, since a runner's values may be secret.
        names = (
            argument.partition("=")[0]
            for argument in unknown
            if argument.startswith("--")
        )
        logger.warning("ignoring unknown arguments: %s", " ".join(names))
    try:
        return 1 if args.run(args) else 0
    except InputNotReady as refusal:
        logger.error(refusal)
        return 1


def _list(args: argparse.Namespace) -> None:
    """List the names that 'report' takes."""
    for name, function in sorted(discover_runnables().items()):
        print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")


def _report(args: argparse.Namespace) -> None:
    """Show or store the result of a report, check, model or replay."""
    report = discover_runnables()[args.name]
    keeps = "output_dir" in inspect.signature(report).parameters
    if args.keep and not keeps:
        raise SystemExit(f"{args.name} stores nothing that --keep could keep")
    kept = {"output_dir": args.keep} if keeps else {}
    _write_or_show(report(_spark(), _resolve_source(args), **kept), args.output)


def _sql(args: argparse.Namespace) -> None:
    """Show or store the result of a SQL query on the tables."""
    register_views(open_layers(_spark(), _resolve_source(args)), args.date)
    _write_or_show(_spark().sql(args.query), args.output)


def _upload(args: argparse.Namespace) -> bool:
    """Copy complete dates from a drop folder to landing."""
    lake = _lake(args)
    return bool(
        upload_dates(lake.spark, args.date, args.drop, lake.landing_dir).refused
    )


def _load(args: argparse.Namespace) -> None:
    """Load landing files into the raw layer."""
    reading = {"check_header": args.check_header, "multiline": args.multiline}
    load_dates(_resolve_lake_for_stage(LOAD, args), args.date, args.batch_id, **reading)


def _validate(args: argparse.Namespace) -> None:
    """Validate raw rows into the processed layer and the quarantine."""
    validate_dates(_resolve_lake_for_stage(VALIDATE, args), args.date, _options(args))


def _curate(args: argparse.Namespace) -> None:
    """Build the star schema from the processed layer."""
    curate_dates(_resolve_lake_for_stage(CURATE, args), args.date)


def _gate(args: argparse.Namespace) -> bool:
    """Curate the dates that pass every quality rule, and hold the others back."""
    decisions = run_quality_gate(
        _lake(args, _STAR_SCHEMA_FOLDERS), args.date, args.outcomes
    )
    return any(decision.action == HELD for decision in decisions)


def _publish(args: argparse.Namespace) -> bool:
    """Write the four KPI reports as CSV files."""
    return (
        publish_kpis(
            _lake(args, _STAR_SCHEMA_FOLDERS), args.output, args.database
        ).status
        == REFUSED
    )


def _run(args: argparse.Namespace) -> bool:
    """Load, validate and curate, stopping each date at its first failed stage."""
    settings = {
        "resume": args.resume,
        "batch_id": args.batch_id,
        "options": _options(args),
    }
    return bool(run_dates(_lake(args), args.date, **settings))


def _backfill(args: argparse.Namespace) -> None:
    """Build the loaded dates that the curated layer lacks."""
    print(*backfill(_lake(args), _options(args)), sep="\n")


def _status(args: argparse.Namespace) -> bool:
    """Show the dates that are not finished, with their last stage and why it failed."""
    journal = _lake(args).journal.latest()
    unfinished = journal.filter(
        f"stage != '{CURATE}' OR status != '{SUCCEEDED}'"
    ).collect()
    for entry in sorted(unfinished):
        print(entry.ingest_date, entry.stage, entry.status, entry.detail or "")
    return bool(unfinished)


def _register(args: argparse.Namespace) -> None:
    """Register the lake's tables in the catalog, or make their new dates visible."""
    register_lake(_lake(args), args.database)


def _replay(args: argparse.Namespace) -> None:
    """Release quarantined rows whose parents came on another day."""
    replay_quarantine(_lake(args)).groupBy("entity").count().show()


def _repair(args: argparse.Namespace) -> None:
    """Mend padding, case and decimal commas in the quarantine, and validate it again."""
    repair_quarantine(_lake(args)).groupBy("entity").sum().show()


def _stream(args: argparse.Namespace) -> None:
    """Bring a streaming job up to date, or keep it running."""
    lake, kind = _lake(args), STREAMS[args.name]
    if kind is ingestion.EventLoader:
        advance = kind(lake.spark, lake.landing_dir, args.output).catch_up
    else:
        validates = issubclass(kind, ingestion.ValidatingJob)
        parents = {"processed": StoredLayers(lake).processed} if validates else {}
        advance = partial(
            kind.with_own_feed(lake.spark, args.output, **parents).follow, lake
        )
    advance()
    while args.every:
        time.sleep(args.every)
        advance()


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_folder_overrides(args: argparse.Namespace) -> dict[str, str]:
    return {
        f"{name}_dir": path
        for name in FOLDERS
        if (path := getattr(args, f"{name}_dir"))
    }


def _lake(args: argparse.Namespace, needed: Sequence[str] = FOLDERS) -> Lake:
    folders = _get_folder_overrides(args)
    missing = [f"--{name}-dir" for name in needed if f"{name}_dir" not in folders]
    if missing and not args.lake:
        raise SystemExit(f"give the root folder, or also {' '.join(missing)}")
    return Lake.at(_spark(), args.lake, **folders)


def _resolve_source(args: argparse.Namespace) -> str | Layers:
    """What a report reads: one folder, or the stored layers of a lake that has several."""
    if args.lake and not _get_folder_overrides(args):
        return args.lake
    return StoredLayers(_lake(args, [name for name in FOLDERS if name != "landing"]))


def _resolve_lake_for_stage(stage: str, args: argparse.Namespace) -> Lake:
    lake = _lake(args)
    require_input(lake, stage, args.date)
    return lake


def _options(args: argparse.Namespace) -> ValidationOptions:
    return ValidationOptions(
        enforce_conventions=args.strict,
        reject_unparseable_optionals=args.strict,
        accept_earlier_parents=args.earlier_parents,
    )


def _build_parser() -> argparse.ArgumentParser:
    lake, dates, batch, rules, data = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument(
        "--data", dest="lake", help="a lake's root, a raw folder or an archive"
    )
    data.add_argument("--output", help="new folder for the result as Parquet")
    lake.add_argument(
        "--lake", help="root folder of the layers that have no folder of their own"
    )
    for name in FOLDERS:
        for shared in (lake, data):
            shared.add_argument(
                f"--{name}-dir", help=f"folder to use instead of LAKE/{name}"
            )
    dates.add_argument("--date", required=True, nargs="+", type=date.fromisoformat)
    batch.add_argument(
        "--batch-id", help="lineage id of the load; a new one by default"
    )
    rules.add_argument(
        "--strict", action="store_true", help="enforce the optional rules too"
    )
    rules.add_argument(
        "--earlier-parents",
        action="store_true",
        help="accept parents of earlier dates too",
    )

    parser = argparse.ArgumentParser(prog="waybill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, parents=shared, help=run.__doc__, allow_abbrev=False
        )
        added.set_defaults(run=run)
        return added

    command(_upload, lake, dates).add_argument(
        "--drop", required=True, help="the senders' folder"
    )
    load = command(_load, lake, dates, batch)
    load.add_argument(
        "--check-header", action="store_true", help="fail on a changed CSV header"
    )
    load.add_argument(
        "--multiline", action="store_true", help="let quoted CSV values span lines"
    )
    command(_validate, lake, dates, rules)
    command(_curate, lake, dates)
    gate = command(_gate, lake, dates)
    gate.add_argument(
        "--outcomes", required=True, help="folder that keeps every rule's outcome"
    )
    publish = command(_publish, lake)
    publish.add_argument(
        "--output", required=True, help="folder that keeps every run's files"
    )
    publish.add_argument("--database", help="where the curated tables are registered")
    run = command(_run, lake, dates, batch, rules)
    run.add_argument(
        "--resume", action="store_true", help="go on where each date has stopped"
    )
    command(_backfill, lake, rules)
    command(_status, lake)
    command(_register, lake).add_argument("--database", required=True)
    command(_replay, lake)
    command(_repair, lake)
    stream = command(_stream, lake)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--output", required=True, help="folder for checkpoints and outputs"
    )
    stream.add_argument(
        "--every", type=int, help="keep running, pausing for this many seconds"
    )
    report = command(_report, data)
    report.add_argument(
        "name",
        choices=discover_runnables(),
        metavar="name",
        help="one that 'list' shows",
    )
    report.add_argument(
        "--keep", help="new folder for the outcomes, sketches or models it stores"
    )
    sql = command(_sql, data)
    sql.add_argument(
        "query", help="on fact_shipments, dim_route, processed_orders and so on"
    )
    sql.add_argument(
        "--date", nargs="+", type=date.fromisoformat, help="see these dates only"
    )
    command(_list)
    return parser
