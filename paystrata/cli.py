"""Run the jobs from a shell or a scheduler: `python -m paystrata --help`."""

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.analytics import queries as analytics_queries
from paystrata.models import queries as model_queries
from paystrata.operators.rules import Rule
from paystrata.plans import (
    bronze,
    gold,
    managed,
    medallion,
    repairs,
    reports,
    silver,
    statuses,
)
from paystrata.plans import queries as plan_queries
from paystrata.plans.policy import (
    DEFAULT_POLICY,
    USD_RATES,
    Policy,
    get_enabled_rules,
    get_latest_rates,
    build_custom_policy,
    resolve_update_policy,
)
from paystrata.plans.retraction import retract_files
from paystrata.plans.tables import KPI_MART, MERCHANT_MART, QUARANTINE
from paystrata.quality import landing_checks
from paystrata.quality import queries as quality_queries
from paystrata.quality.audits import reason_counts, reconcile_stored_row_counts
from paystrata.quality.load_audit import audit_load
from paystrata.session import build_session
from paystrata.sources.catalog import save_managed_table
from paystrata.sources.folders import clear_scratch
from paystrata.sources.landing import export_batches, read_lines
from paystrata.sources.synthetic import generate_payments
from paystrata.sources.warehouse import Warehouse
from paystrata.streaming import queries as streaming_queries
from paystrata.streaming.ingest import stream_into_marts

Command = Callable[[SparkSession, argparse.Namespace], None]


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query that runs on a folder of input tables, by name."""
    modules = (
        plan_queries,
        quality_queries,
        analytics_queries,
        streaming_queries,
        model_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fill a landing folder with made-up payments, one batch per day."""
    payments = generate_payments(
        spark, options.days, options.per_day, seed=options.seed
    )
    print(*export_batches(payments, options.landing), sep="\n")


def build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build all layers from a landing folder, or finish a build that was stopped."""
    landing = options.landing
    policy = _build_policy(spark, options)
    if not options.format:
        medallion.build_layers(_create_warehouse(spark, options), landing, policy)
    elif options.schema:
        target = (options.schema, options.format, options.warehouse)
        managed.build_managed_layers(spark, landing, *target, policy or DEFAULT_POLICY)
    else:
        raise ValueError("managed tables need a --schema")


def update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the files that have landed since the last load, and bring all layers up to date."""
    warehouse = _create_warehouse(spark, options)
    policy = resolve_update_policy(warehouse, _build_policy(spark, options))
    print(bronze.load_new_files(warehouse, options.landing))
    silver.catch_up_silver(warehouse, policy)
    gold.refresh_marts(warehouse)


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep all layers current as files land."""
    warehouse = _create_warehouse(spark, options)
    policy = _build_policy(spark, options)
    stream_into_marts(
        warehouse, options.landing, options.every, policy=policy
    ).awaitTermination()


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a landing folder's batches, unusual headers and malformed records. Nothing is loaded."""
    lines = read_lines(spark, options.landing)
    landing_checks.batch_inventory(lines).orderBy("batch").show(
        options.rows, truncate=False
    )
    unusual = landing_checks.header_verdicts(lines).filter("verdict <> 'exact'")
    for findings in (unusual, landing_checks.malformed_records(lines)):
        findings.orderBy("file_path").show(options.rows, truncate=120)


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build all layers anew, and account for each landing file's records in them."""
    warehouse = _create_warehouse(spark, options)
    traces = audit_load(warehouse, options.landing, _build_policy(spark, options))
    gold.refresh_marts(warehouse)
    _present(traces.orderBy("file_path"), options)


def withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take faulty files out of all layers, and bring back the deliveries that they replaced."""
    files = spark.createDataFrame(
        [(name,) for name in options.files], "_source_file string"
    )
    retract_files(_create_warehouse(spark, options), files)


def notices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a feed of status notices to silver, and refresh the marts."""
    warehouse = _create_warehouse(spark, options)
    statuses.apply_notices(warehouse, spark.read.parquet(options.feed))
    gold.refresh_marts(warehouse)


def repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Release the quarantined payments that pass once their format is mended."""
    warehouse = _create_warehouse(spark, options)
    repairs.replay_quarantine(warehouse).groupBy("released").count().show()
    gold.refresh_marts(warehouse)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files that many updates have left in a table that is split by day."""
    print(*_create_warehouse(spark, options).table(options.table).compact(), sep="\n")


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a table into a managed table of the catalog, `schema.name`, replacing that."""
    rows = _create_warehouse(spark, options).table(options.table).read()
    print(save_managed_table(rows, options.target, options.format).count(), "rows")


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the tables' sizes, the pass rate, the reasons for quarantine and the business report."""
    warehouse = _create_warehouse(spark, options)
    merchants = warehouse.table(MERCHANT_MART).read()
    kpis = warehouse.table(KPI_MART).read()
    medallion.list_layer_tables(warehouse).show()
    reconcile_stored_row_counts(warehouse).show()
    reason_counts(warehouse.table(QUARANTINE).read()).show(truncate=False)
    reports.business_report(merchants, kpis).show(truncate=False)


def show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a few rows of a table."""
    _create_warehouse(spark, options).table(options.table).read().show(options.rows)


def history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the latest writes to a table."""
    writes = _create_warehouse(spark, options).table(options.table).history()
    writes.orderBy(F.desc("version")).show(options.rows, truncate=False)


def describe(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the named queries, with what each returns and is good for."""
    for name, function in get_named_queries().items():
        print(f"{name}\n{textwrap.indent(inspect.getdoc(function), '    ')}\n")


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _present(get_named_queries()[options.name](spark, options.data_dir), options)


def parse_args(arguments: Sequence[str] | None = None) -> argparse.Namespace:
    """The options of a command line. Their `run` is the command's function."""
    parser = argparse.ArgumentParser(prog="paystrata")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, *positional: str, warehouse: bool = True
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in positional:
            command.add_argument(name)
        if warehouse:
            command.add_argument(
                "--warehouse", help="folder of the tables (default: the schema's)"
            )
            command.add_argument(
                "--schema", help="catalog schema in which to offer the tables"
            )
        return command

    command = add(generate, "landing", warehouse=False)
    command.add_argument("--days", type=int, default=10)
    command.add_argument("--per-day", type=int, default=500)
    command.add_argument("--seed", type=int, default=42)
    command = _add_policy_options(add(build, "landing"))
    command.add_argument(
        "--format", help="write managed catalog tables in this format instead"
    )
    _add_policy_options(add(update, "landing"))
    add(check, "landing", warehouse=False).add_argument("--rows", type=int, default=20)
    _add_output_options(_add_policy_options(add(audit, "landing")))
    add(withdraw).add_argument(
        "files", nargs="+", help="paths below the landing folder"
    )
    command = _add_policy_options(add(watch, "landing"))
    command.add_argument(
        "--every", help='such as "10 minutes" (default: catch up once)'
    )
    add(notices, "feed")
    add(repair)
    add(compact, "table")
    add(export, "table", "target").add_argument("--format", default="parquet")
    add(report)
    add(show, "table").add_argument("--rows", type=int, default=10)
    add(history, "table").add_argument("--rows", type=int, default=5)
    add(describe, warehouse=False)
    command = add(query, warehouse=False)
    command.add_argument("name", choices=sorted(get_named_queries()), metavar="name")
    command.add_argument("data_dir")
    _add_output_options(command)
    return parser.parse_args(arguments)


def main() -> None:
    """Run the command on the process's command line."""
    options = parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paystrata").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            options.run(spark, options)
        finally:
            clear_scratch(spark)


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.schema)


def _add_policy_options(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    group = command.add_argument_group(
        "policy", "by default, the one stored with the tables"
    )
    repeatable = {"action": "append", "default": [], "type": _assignment}
    group.add_argument("--rule", metavar="NAME=SQL", help="an extra rule", **repeatable)
    group.add_argument(
        "--rules", metavar="PARQUET", help="a table of extra field rules"
    )
    group.add_argument(
        "--rate", metavar="CODE=USD", help="a currency's rate", **repeatable
    )
    group.add_argument("--rates", metavar="PARQUET", help="a table of published rates")
    return command


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_policy(spark: SparkSession, options: argparse.Namespace) -> Policy | None:
    if not (options.rule or options.rules or options.rate or options.rates):
        return None
    rules = [Rule(*rule) for rule in options.rule]
    rules += (
        get_enabled_rules(spark.read.parquet(options.rules)) if options.rules else []
    )
    rates = (
        get_latest_rates(spark.read.parquet(options.rates))
        if options.rates
        else USD_RATES
    )
    return build_custom_policy(
        rules, rates | {code: Decimal(rate) for code, rate in options.rate}
    )


def _add_output_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--rows", type=int, default=20, help="how many rows to show")
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )


def _present(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
