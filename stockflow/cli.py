"""Run the loads, reports and streaming jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.channels import (
    ALLOWED_CHANNELS,
    EXCLUDED_CHANNELS,
    ChannelPolicy,
)
from stockflow.functions.sql import register_sql_functions
from stockflow.plans.batch_load import attempt_batch
from stockflow.plans.current_plan import CurrentPlanTable
from stockflow.plans.datasets import DATASET_SOURCES, MANIFEST, register_dataset_sources
from stockflow.plans.loads import Load
from stockflow.plans.publication import publish
from stockflow.plans.sales_table import MonthlySalesTable
from stockflow.registry import named_queries
from stockflow.session import build_session
from stockflow.sources.sql_files import run_sql_file
from stockflow.sources.tables import read_table, register_sources
from stockflow.streaming.alerts import StockoutAlertStream
from stockflow.streaming.job import read_feed
from stockflow.streaming.shop_reports import ShopReportStream
from stockflow.streaming.totals import (
    DailyRevenueStream,
    MonthlySalesStream,
    StockBalanceStream,
)
from stockflow.streaming.unbilled import UnbilledShipmentStream

_STREAMS = {
    "sales_monthly": MonthlySalesStream,
    "daily_revenue": DailyRevenueStream,
    "stock_balance": StockBalanceStream,
    "stockout_alerts": StockoutAlertStream,
    "unbilled_shipments": UnbilledShipmentStream,
    "report_files": ShopReportStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command they name."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockflow").setLevel(logging.INFO)
    args.command(args)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in named_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a ready-made query."""
    query = named_queries()[args.name]
    accepted = inspect.signature(query).parameters
    options = {
        name: getattr(args, name)
        for name in ("as_of", "store", "dates", "monthly_budget")
    }
    options["policy"] = (
        None if args.allow is None and args.exclude is None else _policy(args)
    )
    given = {name: value for name, value in options.items() if value is not None}
    if unknown := sorted(given.keys() - accepted.keys()):
        raise SystemExit(f"{args.name} takes no {' or '.join(unknown)}")
    if "as_of" in accepted:
        given["as_of"] = _resolve_as_of_date(args)
    _write_or_show(query(build_session(), args.data, **given), args.out)


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL file on the source tables. The as-of date is bound as :today."""
    spark = _create_sql_session(args)
    _write_or_show(
        run_sql_file(
            spark,
            args.file,
            {"today": _resolve_as_of_date(args).isoformat(), **args.params},
        ),
        args.out,
    )


def _load(args: argparse.Namespace) -> None:
    """Load a manifest of SQL files, or resume a load that stopped."""
    spark = _create_sql_session(args)
    manifest = MANIFEST
    if args.manifest:
        entries = _json_object(args.manifest.read_text(encoding="utf-8"))
        manifest = {name: args.manifest.parent / path for name, path in entries.items()}
    inputs = f"{args.data} {_policy(args)}"
    batch = attempt_batch(
        spark, manifest, args.as_of, params=args.params, store=args.store, inputs=inputs
    )
    batch.report().show(len(manifest), truncate=False)
    if batch.error is not None:
        raise SystemExit(1)


def _publish(args: argparse.Namespace) -> None:
    """Publish the six datasets in one common shape."""
    spark = build_session()
    register_dataset_sources(spark, args.data, DATASET_SOURCES, _policy(args))
    _write_or_show(publish(spark, _resolve_as_of_date(args), args.store), args.out)


def _merge(args: argparse.Namespace) -> None:
    """Merge one load into the stored monthly sales or the stored purchase plan."""
    spark = build_session()
    if args.table == "sales":
        table = MonthlySalesTable(spark, args.store, _policy(args))
        source = "shipment_lines"
    else:
        table = CurrentPlanTable(spark, args.store)
        source = "plan_revisions"
    table.apply(
        read_table(spark, args.data, source),
        Load(args.number, args.since, args.through),
    )
    _write_or_show(table.read(), args.out)


def _stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job. Each source's files land in a folder of its name under --data."""
    spark = build_session()
    job = _STREAMS[args.name](spark, args.store, _policy(args))
    feeds = [
        read_feed(spark, name, f"{args.data}/{name}", args.files_per_batch)
        for name in job.SOURCES
    ]
    job.start(*feeds, every=args.every).awaitTermination()
    if args.finish:
        job.finish()
    try:
        result = job.read()
    except FileNotFoundError:
        print(f"No files have landed in {args.data} yet.")
    else:
        _write_or_show(result, args.out)


def _create_sql_session(args: argparse.Namespace) -> SparkSession:
    """A session for the user's own SQL, which sees Spark's catalog and the tables of any data folder."""
    spark = build_session()
    if args.data:
        register_sources(spark, args.data, policy=_policy(args))
    else:
        register_sql_functions(spark, _policy(args))
    return spark


def _resolve_as_of_date(args: argparse.Namespace) -> date:
    return args.as_of or date.today()


def _policy(args: argparse.Namespace) -> ChannelPolicy:
    return ChannelPolicy(
        args.allow or ALLOWED_CHANNELS,
        EXCLUDED_CHANNELS if args.exclude is None else args.exclude,
    )


def _json_object(text: str) -> dict[str, object]:
    value = json.loads(text)
    if not isinstance(value, dict):
        raise argparse.ArgumentTypeError(f"expected a JSON object, not {text}")
    return value


def _write_or_show(result: DataFrame, out: str | None) -> None:
    if out:
        result.write.parquet(out)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    day = {"type": date.fromisoformat, "metavar": "DATE"}
    shared = {
        "--data": {"required": True, "help": "folder of the source tables"},
        "--allow": {
            "nargs": "+",
            "metavar": "CHANNEL",
            "help": "the allow list, in place of the default",
        },
        "--exclude": {
            "nargs": "*",
            "metavar": "CHANNEL",
            "help": "the deny list, in place of the default",
        },
        "--as-of": {**day, "help": "as-of date (default: today)"},
        "--params": {
            "type": _json_object,
            "default": {},
            "help": "further SQL parameters, as a JSON object",
        },
        "--store": {
            "required": True,
            "help": "folder in which the job keeps its tables",
        },
        "--out": {
            "help": "new folder for the result as Parquet (default: print its first rows)"
        },
    }

    def command(
        handler: Callable[[argparse.Namespace], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **shared[option])
        return subparser

    policy = ("--allow", "--exclude")
    sources = ("--data", *policy)
    command(_list)

    run = command(_run, *sources, "--as-of", "--out")
    run.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see the command list"
    )
    run.add_argument("--store", help=shared["--store"]["help"])
    run.add_argument("--dates", nargs="+", **day, help="the as-of dates of a backfill")
    run.add_argument(
        "--monthly-budget", type=Decimal, help="the buying budget of a purchase plan"
    )

    sql = command(_sql, *policy, "--as-of", "--params", "--out")
    sql.add_argument("file", type=Path)

    load = command(_load, *policy, "--as-of", "--params", "--store")
    load.add_argument(
        "--manifest",
        type=Path,
        help="JSON object of dataset names and SQL files (default: the six)",
    )
    for with_own_sql in (sql, load):
        with_own_sql.add_argument(
            "--data", help="folder of the source tables (default: only Spark's catalog)"
        )

    command(_publish, *sources, "--as-of", "--store", "--out")

    merge = command(_merge, *sources, "--store", "--out")
    merge.add_argument("table", choices=["sales", "plan"])
    merge.add_argument("number", type=int, help="the load's number")
    merge.add_argument("--since", **day, help="first UTC day of loaded_at")
    merge.add_argument("--through", **day, help="last UTC day of loaded_at")

    stream = command(_stream, *sources, "--store", "--out")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--every",
        help='keep running at this interval, such as "5 minutes" (default: catch up)',
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="most files of each source in one micro-batch",
    )
    stream.add_argument(
        "--finish",
        action="store_true",
        help="the feeds have ended: settle what still waits",
    )
    return parser
