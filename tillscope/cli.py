"""Command-line interface: ``python -m tillscope <command>``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillscope import application
from tillscope.analytics import FUNCTIONS, Analytics
from tillscope.ingest import constraints, export
from tillscope.ingest.warehouse import Warehouse
from tillscope.operators.offers import CheckCampaign, CrossSellCampaign, VisitCampaign
from tillscope.queries import (
    campaigns,
    customer_scores,
    group_scores,
    loading,
    mining,
    offers,
    publishing,
    quality,
    reports,
    standard,
    streams,
    views,
)
from tillscope.session import build_session
from tillscope.sources import files
from tillscope.sources.dataset import Dataset
from tillscope.sources.delimited import LINE_FEED, TAB

JOB_MODULES = (
    loading,
    quality,
    views,
    publishing,
    customer_scores,
    group_scores,
    offers,
    campaigns,
    reports,
    mining,
    streams,
)
CAMPAIGN_TYPES = {
    "check": CheckCampaign,
    "visit": VisitCampaign,
    "cross_sell": CrossSellCampaign,
}


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs in ``tillscope.queries``, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def read_campaigns(path: str | None) -> application.Campaigns:
    """Read a JSON file with one object per campaign type. Missing types use the standard ones."""
    config = json.loads(Path(path).read_text(), parse_float=Decimal) if path else {}
    overrides = {
        kind: CAMPAIGN_TYPES[kind](**params) for kind, params in config.items()
    }
    return application.Campaigns(**vars(standard.CAMPAIGNS) | overrides)


def _open_tables(spark: SparkSession, folder: str) -> Dataset:
    if files.find(spark, folder, "*.parquet"):
        return Dataset.from_parquet(spark, folder)
    if not files.find(spark, folder, "*"):
        raise FileNotFoundError(f"{folder} holds no tables")
    return Warehouse(spark, folder).dataset()


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = get_builtin_jobs()[options.job]
    if "output" not in inspect.signature(job).parameters:
        return job(spark, options.tables)
    if not options.state:
        raise SystemExit(
            f"{options.job} stores tables; name a folder for them with --state"
        )
    return job(spark, options.tables, options.state)


def _import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse)
    if options.table:
        return warehouse.import_table(
            options.table, options.path, options.separator, options.line_end
        )
    return warehouse.import_dataset(
        options.path,
        options.separator,
        options.extension,
        options.suffix,
        options.line_end,
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    data = _open_tables(spark, options.tables)
    if options.table:
        export.export_table(data, options.table, options.path, options.separator)
    else:
        export.export_dataset(spark, data, options.path, options.separator)


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return constraints.constraint_violations(_open_tables(spark, options.tables))


def _offers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    results = application.run(
        spark,
        options.delivery,
        options.output,
        read_campaigns(options.campaigns),
        options.separator,
        options.extension,
        options.suffix,
        options.line_end,
    )
    return results.all_offers()


def _parse_parameter(text: str) -> object:
    """Parse a JSON value such as a number or null, falling back to the raw string."""
    try:
        return json.loads(text, parse_float=Decimal)
    except json.JSONDecodeError:
        return text


def _parse_arguments(parameters: Sequence[str]) -> tuple[list, dict]:
    parts = [text.rpartition("=") for text in parameters]
    args = [_parse_parameter(value) for name, _, value in parts if not name]
    return args, {name: _parse_parameter(value) for name, _, value in parts if name}


def _call(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    args, kwargs = _parse_arguments(options.parameters)
    analytics = Analytics(_open_tables(spark, options.tables))
    return analytics.call(options.function, *args, **kwargs)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    analytics = Analytics(_open_tables(spark, options.tables))
    analytics.register_all()
    for name, function, *parameters in options.call:
        args, kwargs = _parse_arguments(parameters)
        analytics.register_call(name, function, *args, **kwargs)
    return spark.sql(options.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillscope", description="Loyalty analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that is configured"
    )
    parser.add_argument(
        "--save", help="new folder for the result as Parquet, instead of a preview"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    tables_kwargs = {"help": "a warehouse, or a folder of <table>.parquet"}

    def add_command(
        name: str, action: Callable | None, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", None, "list the ready-made jobs")

    run_cmd = add_command("run", _run, "run a ready-made job")
    run_cmd.add_argument("job", choices=get_builtin_jobs(), metavar="job")
    run_cmd.add_argument("tables", help="a folder of <table>.parquet")
    run_cmd.add_argument("--state", help="where a job that stores tables keeps them")

    import_cmd = add_command("import", _import, "import text files into a warehouse")
    import_cmd.add_argument(
        "path", help="a folder with all eight tables, or the files of --table"
    )
    import_cmd.add_argument("warehouse")

    export_cmd = add_command("export", _export, "export tables as text")
    export_cmd.add_argument("tables", **tables_kwargs)
    export_cmd.add_argument("path")

    add_command("validate", _validate, "report broken constraints").add_argument(
        "tables", **tables_kwargs
    )

    offers_cmd = add_command(
        "offers", _offers, "turn a delivery of text files into offers"
    )
    offers_cmd.add_argument("delivery")
    offers_cmd.add_argument("output")
    offers_cmd.add_argument("--campaigns", help="a JSON file with the offer parameters")

    call_cmd = add_command(
        "call", _call, "call a margin, reward, target or offer function"
    )
    call_cmd.add_argument("tables", **tables_kwargs)
    call_cmd.add_argument("function", choices=FUNCTIONS)
    call_cmd.add_argument(
        "parameters", nargs="*", help="values in order, or name=value"
    )

    sql_cmd = add_command("sql", _sql, "query the eight tables and five views")
    sql_cmd.add_argument("tables", **tables_kwargs)
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument(
        "--call",
        nargs="+",
        action="append",
        default=[],
        metavar="NAME FUNCTION PARAMETER",
        help="let the statement use a function's result under a name; may be repeated",
    )

    for subparser in (import_cmd, export_cmd):
        subparser.add_argument("--table", help="only this table")
    for subparser in (import_cmd, export_cmd, offers_cmd):
        subparser.add_argument("--separator", default=TAB)
    for subparser in (import_cmd, offers_cmd):
        subparser.add_argument("--extension", default="tsv")
        subparser.add_argument(
            "--suffix", default="", help="as in <table><suffix>.<extension>"
        )
        subparser.add_argument(
            "--crlf",
            dest="line_end",
            action="store_const",
            const="\r\n",
            default=LINE_FEED,
            help="lines end with a carriage return and a line feed",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.action is None:
        for name, job in get_builtin_jobs().items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session(options.master)
    result = options.action(spark, options)
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(truncate=False)
