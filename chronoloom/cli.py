"""The command line. A scheduler calls one command per job; each prints its row counts as one line of JSON."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from inspect import getdoc, signature

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from chronoloom.catalog import get_all_queries
from chronoloom.functions.times import to_naive_utc
from chronoloom.plans.accounts.daily import refresh_accounts
from chronoloom.plans.accounts.model import AccountModel
from chronoloom.plans.accounts.reports import publish_account_table
from chronoloom.plans.parties.rebuild import rebuild_bridge
from chronoloom.plans.phones.contacts import PartyData
from chronoloom.plans.phones.history import merge_phone_history, publish_phone_history
from chronoloom.plans.quality.accounts import run_quality_gate
from chronoloom.plans.warehouse.layers import rebuild_warehouse, refresh_warehouse
from chronoloom.plans.warehouse.log import compact_log, ingest_changes
from chronoloom.plans.warehouse.onboarding import Feed, OnboardedTable, onboard_feed
from chronoloom.plans.warehouse.source_table import (
    ProductSource,
    capture_extract_changes,
    refresh_replica,
)
from chronoloom.session import build_session
from chronoloom.sources.inputs import read_path
from chronoloom.sources.schemas import (
    ACCOUNT_MODEL_SCHEMAS,
    CHANGE_LOG_SCHEMA,
    LANDING_LINES_SCHEMA,
)
from chronoloom.sources.tables import Table, publish
from chronoloom.streaming import accounts, contacts, products
from chronoloom.streaming.job import StreamJob

_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder with one <table>.parquet per source table",
    },
    "--location": {"required": True, "help": "folder of the job's tables"},
    "--target": {"required": True, "help": "table to write"},
    "--table": {"required": True, "help": "a stored table"},
    "--log": {"required": True, "help": "the change log"},
    "--changes": {"required": True, "help": "captured changes to store"},
    "--requests": {
        "required": True,
        "help": "inserts, updates and deletes to carry out, in the form of log rows",
    },
    "--extracts": {"required": True, "help": "full extracts of the product table"},
    "--lines": {"required": True, "help": "landed text lines"},
    "--csv": {"required": True, "help": "CSV file or folder, with a header"},
    "--user": {"required": True, "help": "who to record as having entered the rows"},
    "--dictionary": {
        "required": True,
        "choices": [name for name in ACCOUNT_MODEL_SCHEMAS if name.startswith("dict_")],
    },
    "--feed": {
        "required": True,
        "help": "TOML file with table, keys, time and tracked",
    },
    "--cut-off": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "keep every change from this time on",
    },
    "--source": {
        "required": True,
        "help": "folder in which Parquet files arrive, or a stored log",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--batch-id": {
        "default": "",
        "help": "a name for the requests, needed only to carry out equal ones again",
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time that the run describes; by default now, in UTC",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a further parameter of the query",
    },
    "--match": {
        "choices": ["separate", "pair"],
        "default": "separate",
        "help": "how staging compares id and hash",
    },
    "--extend-end": {
        "action": "store_true",
        "help": "merge unchanged versions instead of dropping them",
    },
    "--merge": {"action": "store_true", "help": "write only the rows that changed"},
    "--strict": {
        "action": "store_true",
        "help": "load nothing into a table that has a refused line",
    },
    "--expect-empty": {
        "action": "store_true",
        "help": "exit with status 1 if there are rows, as for a check",
    },
}

_LOG_STREAM_JOBS = {
    "current-state": products.CurrentState,
    "continuous-history": products.HistoryUpkeep,
    "hourly-counts": products.HourlyChangeCounts,
    "stock-out-alerts": products.StockOutAlerts,
    "lead-times": products.OrderLeadTimes,
}
_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    str: str,
}
_STREAM_OPTIONS = ["--source", "--location", "--checkpoint", "--every"]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:34}{getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig()
    logging.getLogger("chronoloom").setLevel(logging.INFO)
    counts = options.run(
        spark or build_session(f"chronoloom {options.command}"), options
    )
    print(json.dumps(counts))
    return int(bool(getattr(options, "expect_empty", False) and counts["rows"]))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="chronoloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable, *options: str) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"), help=getdoc(run)
        )
        for option in options:
            added.add_argument(option, **_OPTIONS[option])
        added.set_defaults(run=run)
        return added

    commands.add_parser("list", help="List the queries.")
    query = command(
        _query, "--data", "--target", "--run-time", "--set", "--expect-empty"
    )
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    command(_change_products, "--requests", "--location", "--run-time", "--batch-id")
    command(_capture_changes, "--extracts", "--log")
    command(_ingest_changes, "--changes", "--log")
    command(_compact_log, "--log", "--target", "--cut-off")
    command(_refresh_replica, "--extracts", "--log", "--target")
    command(_refresh_warehouse, "--log", "--location", "--run-time", "--match")
    command(_rebuild_warehouse, "--log", "--location", "--run-time", "--match")
    command(_onboard, "--data", "--feed", "--location")
    command(_refresh_onboarded, "--data", "--feed", "--location", "--run-time")
    command(
        _phone_history, "--data", "--target", "--run-time", "--extend-end", "--merge"
    )
    command(_rebuild_bridge, "--data", "--target", "--run-time")
    command(_refresh_accounts, "--lines", "--location", "--run-time")
    command(_load_accounts, "--lines", "--location", "--strict")
    command(_merge_accounts, "--lines", "--location")
    command(_load_dictionary, "--lines", "--location", "--dictionary")
    command(
        _import_dictionary,
        "--csv",
        "--location",
        "--dictionary",
        "--user",
        "--run-time",
    )
    command(_account_table, "--location", "--target", "--run-time")
    command(_quality_gate, "--data", "--location")
    command(_stream_extracts, *_STREAM_OPTIONS)
    command(_stream_warehouse, *_STREAM_OPTIONS, "--run-time", "--match")
    command(_stream_log, *_STREAM_OPTIONS).add_argument(
        "table", choices=_LOG_STREAM_JOBS
    )
    command(_stream_contacts, *_STREAM_OPTIONS, "--data", "--run-time")
    command(_stream_phone_history, *_STREAM_OPTIONS, "--data", "--run-time")
    command(_stream_accounts, *_STREAM_OPTIONS)
    command(_superseded, "--table")
    return parser


def _get_run_time(options: Namespace) -> datetime:
    return to_naive_utc(options.run_time or datetime.now(UTC))


def _query(spark: SparkSession, options: Namespace) -> dict:
    """Run a query over a folder of source tables and store its result."""
    query = get_all_queries()[options.name]
    run_time = _get_run_time(options)
    kinds = {
        name: type(parameter.default)
        for name, parameter in signature(query).parameters.items()
    }
    arguments = {
        name: value
        for name, value in {"run_time": run_time, "day": run_time.date()}.items()
        if name in kinds
    }
    for name, _, text in (setting.partition("=") for setting in options.set):
        if kinds.get(name) not in _PARSERS:
            raise SystemExit(
                f"{options.name} has no parameter {name} that --set can give"
            )
        arguments[name] = _PARSERS[kinds[name]](text)
    return {
        "rows": publish(query(spark, options.data, **arguments), options.target).count()
    }


def _change_products(spark: SparkSession, options: Namespace) -> dict:
    """Insert, update and delete products in the source table, logging every change."""
    requests = read_path(spark, options.requests, CHANGE_LOG_SCHEMA)
    return ProductSource(spark, options.location).apply(
        requests, _get_run_time(options), options.batch_id
    )


def _capture_changes(spark: SparkSession, options: Namespace) -> dict:
    """Log how the latest extract differs from the last one captured, or for a new log from the earliest."""
    return {
        "rows": capture_extract_changes(spark, options.extracts, options.log).count()
    }


def _ingest_changes(spark: SparkSession, options: Namespace) -> dict:
    """Append captured changes to the log."""
    return {"rows": ingest_changes(spark, options.changes, options.log)}


def _compact_log(spark: SparkSession, options: Namespace) -> dict:
    """Write a shorter copy of the log."""
    return compact_log(spark, options.log, options.target, options.cut_off)


def _refresh_replica(spark: SparkSession, options: Namespace) -> dict:
    """Bring a copy of the product table up to date with the log."""
    return {
        "rows": refresh_replica(
            spark, options.extracts, options.log, options.target
        ).count()
    }


def _refresh_warehouse(spark: SparkSession, options: Namespace) -> dict:
    """The daily run: stage, history, calendar and marts."""
    return refresh_warehouse(
        spark, options.log, options.location, _get_run_time(options), options.match
    )


def _rebuild_warehouse(spark: SparkSession, options: Namespace) -> dict:
    """Empty the warehouse and reload the whole log."""
    runs = rebuild_warehouse(
        spark, options.log, options.location, _get_run_time(options), options.match
    )
    return {"runs": publish(runs, f"{options.location}/report/rows_per_run").count()}


def _onboard(spark: SparkSession, options: Namespace) -> dict:
    """Build the history of a further source table from its configuration."""
    return {
        "rows": onboard_feed(
            spark, options.data, Feed.from_toml(options.feed), options.location
        ).count()
    }


def _refresh_onboarded(spark: SparkSession, options: Namespace) -> dict:
    """Carry a further source table's changes since the last run through log, stage, history and report."""
    feed = Feed.from_toml(options.feed)
    source = feed.read(spark, options.data)
    return {
        "rows": OnboardedTable(spark, options.location, feed, source.schema).refresh(
            source, _get_run_time(options)
        )
    }


def _phone_history(spark: SparkSession, options: Namespace) -> dict:
    """Publish the phone history of individual customers."""
    write = merge_phone_history if options.merge else publish_phone_history
    rows = write(
        PartyData.in_folder(spark, options.data),
        options.target,
        _get_run_time(options),
        options.extend_end,
    )
    return {"rows": rows.count()}


def _rebuild_bridge(spark: SparkSession, options: Namespace) -> dict:
    """Cluster the parties into persons and write the bridge that follows."""
    bridge = rebuild_bridge(
        PartyData.in_folder(spark, options.data),
        options.target,
        _get_run_time(options).date(),
    )
    return dict(bridge.groupBy("change").count().collect())


def _refresh_accounts(spark: SparkSession, options: Namespace) -> dict:
    """The daily run of the account area: merge landed lines, check the model and publish the accounts."""
    lines = read_path(spark, options.lines, LANDING_LINES_SCHEMA)
    return {
        "rows": refresh_accounts(
            lines, options.location, _get_run_time(options).date()
        ).count()
    }


def _load_accounts(spark: SparkSession, options: Namespace) -> dict:
    """Append landed lines to the account model."""
    lines = read_path(spark, options.lines, LANDING_LINES_SCHEMA)
    return AccountModel(spark, options.location).load_lines(lines, options.strict)


def _merge_accounts(spark: SparkSession, options: Namespace) -> dict:
    """Merge landed account versions into the account table."""
    lines = read_path(spark, options.lines, LANDING_LINES_SCHEMA)
    return AccountModel(spark, options.location).merge_account_versions(lines)


def _load_dictionary(spark: SparkSession, options: Namespace) -> dict:
    """Upsert a dictionary's landed lines."""
    lines = read_path(spark, options.lines, LANDING_LINES_SCHEMA)
    return AccountModel(spark, options.location).upsert_dictionary(
        lines, options.dictionary
    )


def _import_dictionary(spark: SparkSession, options: Namespace) -> dict:
    """Replace a dictionary with the content of CSV files."""
    model = AccountModel(spark, options.location)
    return {
        "rows": model.import_dictionary(
            options.csv, options.dictionary, options.user, _get_run_time(options)
        )
    }


def _account_table(spark: SparkSession, options: Namespace) -> dict:
    """Publish every account with its holders and decoded codes."""
    model = AccountModel(spark, options.location)
    return {
        "rows": publish_account_table(
            model, _get_run_time(options).date(), options.target
        ).count()
    }


def _quality_gate(spark: SparkSession, options: Namespace) -> dict:
    """Publish the accounts that pass all rules and quarantine the others."""
    verdicts = run_quality_gate(AccountModel(spark, options.data), options.location)
    return {
        "published": verdicts.where("published").count(),
        "quarantined": verdicts.where("NOT published").count(),
    }


def _stream_extracts(spark: SparkSession, options: Namespace) -> dict:
    """Log the changes of arriving extracts."""
    return _run_streaming_job(products.ExtractCapture(spark, options.location), options)


def _stream_warehouse(spark: SparkSession, options: Namespace) -> dict:
    """Keep the warehouse up to date from arriving log files."""
    return _run_streaming_job(
        products.WarehouseRefresh(
            spark, options.location, options.run_time, options.match
        ),
        options,
    )


def _stream_log(spark: SparkSession, options: Namespace) -> dict:
    """Keep one report table up to date from arriving log files."""
    return _run_streaming_job(
        _LOG_STREAM_JOBS[options.table](spark, options.location), options
    )


def _stream_contacts(spark: SparkSession, options: Namespace) -> dict:
    """Re-key arriving contacts to their master parties."""
    bridge = PartyData.in_folder(spark, options.data).bridge
    return _run_streaming_job(
        contacts.ContactResolution(
            spark, options.location, bridge, _get_run_time(options).date()
        ),
        options,
    )


def _stream_phone_history(spark: SparkSession, options: Namespace) -> dict:
    """Keep the phone history up to date from arriving contacts."""
    data = PartyData.in_folder(spark, options.data)
    return _run_streaming_job(
        contacts.PhoneHistoryUpkeep(
            spark, options.location, data, _get_run_time(options)
        ),
        options,
    )


def _stream_accounts(spark: SparkSession, options: Namespace) -> dict:
    """Load arriving account lines."""
    return _run_streaming_job(accounts.AccountIngest(spark, options.location), options)


def _superseded(spark: SparkSession, options: Namespace) -> dict:
    """List the folders of a table that can be archived."""
    return {"folders": Table(spark, options.table, StructType()).superseded_folders()}


def _run_streaming_job(job: StreamJob, options: Namespace) -> dict:
    job.start(options.source, options.checkpoint, options.every).awaitTermination()
    return {"rows": job.result().count()}
