"""CLI commands. Each takes the context plus its own arguments, and its docstring is used as the help text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Row

from orecart.cli.context import Context
from orecart.errors import BuildFailed, ConfigError
from orecart.history.erasure import erase_deleted_accounts
from orecart.history.recording import record_changes, record_user_versions
from orecart.incremental import extract
from orecart.incremental.audits import drift, find_late_arrivals, load_calendar
from orecart.incremental.compaction import compact_loads
from orecart.incremental.refresh import refresh_from_bronze, sync_from_source
from orecart.marts import build_marts, select_marts
from orecart.models.catalog import MODELS, with_inline_staging, with_upstream
from orecart.plans import layers, retention
from orecart.plans.adoption import stage_legacy_loads, adopt_and_backfill
from orecart.plans.backfill import BackfillReport, find_buildable_dates, rebuild_stale
from orecart.plans.backfill import backfill as backfill_dates
from orecart.plans.daily import run_day
from orecart.plans.ingest import adopt_folders, ingest_tables
from orecart.plans.sampling import sample_environment
from orecart.plans.screening import stage_legacy_load, validate_and_stage_orders
from orecart.plans.status import lake_status
from orecart.plans.totals import day_totals
from orecart.quality.gate import gate_report, publish_passing_dates
from orecart.reports import discover_queries
from orecart.serving.analyst import AnalystSession, discreet_errors
from orecart.serving.dashboards import DASHBOARDS
from orecart.sources.lake import GOLD, SILVER
from orecart.streaming.arrivals import ArrivalWatcher
from orecart.streaming.gold import GOLD_STREAMS, FirstDayOrders
from orecart.streaming.job import StreamJob
from orecart.streaming.silver import SILVER_STREAMS

Argument = tuple[str, dict[str, Any]]

COMMANDS: dict[Callable[..., None], Sequence[Argument]] = {}
STREAMS = {
    job.name.removeprefix("streamed_"): job for job in (*SILVER_STREAMS, *GOLD_STREAMS)
}


def command(*arguments: Argument) -> Callable:
    """Register the decorated function as a CLI command with the given arguments."""

    def register(handler: Callable[..., None]) -> Callable[..., None]:
        COMMANDS[handler] = arguments
        return handler

    return register


def argument(name: str, **options: Any) -> Argument:
    """Define an argument using the options of ``ArgumentParser.add_argument``."""
    return name, options


def flag(name: str, help_text: str) -> Argument:
    """Define a boolean flag."""
    return argument(name, action="store_true", help=help_text)


def date_argument(name: str) -> Argument:
    """Define an argument parsed as an ISO date."""
    return argument(name, type=date.fromisoformat, help="YYYY-MM-DD")


RUN_DATE = date_argument("run_date")
TABLE = argument("table", help="a configured source table")
DATE_RANGE = (date_argument("--start"), date_argument("--end"))
ENFORCE_CHECKS = flag("--enforce-checks", "fail if a data test fails")
STEPS = argument(
    "--commands", nargs="+", choices=layers.COMMANDS, default=layers.COMMANDS
)
TRIGGER_INTERVAL = argument(
    "--every", help="keep running and look for files this often, such as '1 minute'"
)
OUTPUT_OPTIONS = (
    argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    ),
    argument("--rows", type=int, default=20, help="how many rows to show"),
)


# Building the lake


@command(
    RUN_DATE, flag("--resume", "keep what an earlier attempt completed"), ENFORCE_CHECKS
)
def day(context: Context, run_date: date, resume: bool, enforce_checks: bool) -> None:
    """Run the full pipeline (bronze, silver, gold and data tests) for one date."""
    _print_summary(
        run_day(
            context.lake,
            context.source,
            run_date,
            context.tables,
            resume,
            enforce_checks,
        )
    )


@command(RUN_DATE)
def ingest(context: Context, run_date: date) -> None:
    """Ingest every configured table into bronze."""
    result = ingest_tables(context.lake, context.source, run_date, context.tables)
    _print_list(
        "landed",
        (f"{name} ({row_count} rows)" for name, row_count in result.rows.items()),
    )
    result.raise_on_failure()


@command(argument("name", help="silver or gold"), RUN_DATE, STEPS, ENFORCE_CHECKS)
def layer(
    context: Context,
    name: str,
    run_date: date,
    commands: Sequence[str],
    enforce_checks: bool,
) -> None:
    """Build and test the silver or gold layer for one date."""
    _print_summary(
        layers.run_layer(
            context.lake, name, run_date, commands, context.tables, enforce_checks
        )
    )


@command(
    argument("name", choices=[spec.name for spec in MODELS]),
    RUN_DATE,
    STEPS,
    ENFORCE_CHECKS,
)
def model(
    context: Context,
    name: str,
    run_date: date,
    commands: Sequence[str],
    enforce_checks: bool,
) -> None:
    """Build and test one model for one date from its stored inputs, without rebuilding other models."""
    _print_summary(
        layers.run_model(
            context.lake, name, run_date, commands, context.tables, enforce_checks
        )
    )


@command(
    *DATE_RANGE,
    argument(
        "--select",
        nargs="+",
        default=[spec.name for spec in MODELS],
        help="these models and what they read",
    ),
    flag("--force", "also rebuild dates that are up to date"),
    flag("--gold-only", "build gold straight from bronze, without storing silver"),
)
def backfill(
    context: Context,
    start: date | None,
    end: date | None,
    select: Sequence[str],
    force: bool,
    gold_only: bool,
) -> None:
    """Backfill silver, gold and their test results for a range of ingested dates."""
    models = with_upstream(select)
    if gold_only:
        models = [with_inline_staging(spec) for spec in models if spec.layer == GOLD]
    _print_dates_summary(
        backfill_dates(context.lake, start, end, models, context.tables, force)
    )


@command(TRIGGER_INTERVAL)
def watch(context: Context, every: str | None) -> None:
    """Build and test each date as soon as both of its bronze tables have landed."""
    watcher = ArrivalWatcher(context.lake, context.tables)
    _run_stream(watcher, every)
    if failures := watcher.failures():
        raise BuildFailed(
            "; ".join(
                f"could not build {run_date}: {reason}"
                for run_date, reason in failures.items()
            )
        )


@command(*DATE_RANGE, *OUTPUT_OPTIONS)
def gate(
    context: Context,
    start: date | None,
    end: date | None,
    output: str | None,
    rows: int,
) -> None:
    """Run data tests on a range of ingested dates and build gold only for those that pass."""
    publish_passing_dates(context.lake, start, end, context.tables)
    _write_or_show(
        gate_report(context.lake).orderBy("snapshot_date", ascending=False),
        output,
        rows,
    )


@command(RUN_DATE)
def quarantine(context: Context, run_date: date) -> None:
    """Stage orders for one date, quarantining rows that would fail a data test."""
    validate_and_stage_orders(context.lake, run_date)
    print(
        f"rows in quarantine: {context.lake.quarantine('stg_orders').read(run_date).count()}"
    )


@command(RUN_DATE, argument("names", nargs="*", help="default: the configured marts"))
def marts(context: Context, run_date: date, names: Sequence[str]) -> None:
    """Build report and prediction marts in gold from one date's silver tables."""
    selected_marts = select_marts(
        names or context.config.mart_names, context.config.sql_marts
    )
    build_marts(context.lake, run_date, selected_marts)
    _print_list("written", selected_marts)


@command(date_argument("--end"))
def history(context: Context, end: date | None) -> None:
    """Update the user and order change feeds and the user version history."""
    users = context.config.table("users")
    orders = context.config.table("orders")
    for table in (users, orders):
        _print_list(
            f"changes of {table.name}", record_changes(context.lake, table, end)
        )
    _print_list("versions of users", record_user_versions(context.lake, users, end))


# Incremental loading and streaming


@command(TABLE, date_argument("start"), date_argument("end"))
def catch_up(context: Context, table: str, start: date, end: date) -> None:
    """Ingest missing incremental loads for the weekdays in a date range."""
    _print_list(
        "landed",
        extract.catch_up(
            context.lake, context.source, context.config.table(table), start, end
        ),
    )


@command(RUN_DATE)
def refresh(context: Context, run_date: date) -> None:
    """Merge bronze loads up to a date into the current-state tables and downstream gold, updating only affected rows."""
    _print_list("applied", refresh_from_bronze(context.lake, run_date))


@command(RUN_DATE, *OUTPUT_OPTIONS)
def sync(context: Context, run_date: date, output: str | None, rows: int) -> None:
    """Reconcile current-state tables and downstream gold with a full extract, applying missed changes and deletes."""
    changes = sync_from_source(context.lake, context.source, run_date)
    _write_or_show(
        changes.filter("corrected_orders > 0 OR old_revenue <> new_revenue"),
        output,
        rows,
    )


@command(TABLE, date_argument("cutoff"))
def compact(context: Context, table: str, cutoff: date) -> None:
    """Compact a table's incremental loads up to a cutoff date into a single load."""
    print(
        "compacted"
        if compact_loads(context.lake, context.config.table(table), cutoff)
        else "nothing to compact"
    )


@command(
    argument("kind", choices=("calendar", "late", "drift")), TABLE, *OUTPUT_OPTIONS
)
def audit(
    context: Context, kind: str, table: str, output: str | None, rows: int
) -> None:
    """Audit a table's incremental loads for schedule deviations, late-arriving rows or drift from the source."""
    spec = context.config.table(table)
    bronze = context.lake.bronze(table)
    loads = bronze.read_dates(bronze.dates())
    if kind == "calendar":
        findings = load_calendar({spec: loads})
    elif kind == "late":
        findings = find_late_arrivals(loads, spec)
    else:
        findings = drift(context.source.read(spec), loads, spec)
    _write_or_show(findings, output, rows)


@command(
    argument("job", choices=STREAMS),
    argument("--users", help="inbox of user files"),
    argument("--orders", help="inbox of order files"),
    argument("--max-bytes", type=int, help="upper limit on the input of one batch"),
    argument(
        "--lanes",
        type=int,
        help="for first_day_orders: over how many tasks one buyer's day is spread",
    ),
    TRIGGER_INTERVAL,
)
def stream(
    context: Context,
    job: str,
    users: str | None,
    orders: str | None,
    max_bytes: int | None,
    lanes: int | None,
    every: str | None,
) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in its input directories."""
    input_dirs = {
        name: folder
        for name, folder in (("users", users), ("orders", orders))
        if folder
    }
    if lanes is not None and STREAMS[job] is not FirstDayOrders:
        raise ConfigError(f"{job} has no lanes")
    options = {} if lanes is None else {"lanes": lanes}
    _run_stream(STREAMS[job](context.lake, input_dirs, max_bytes, **options), every)


# Maintenance


@command(
    *DATE_RANGE,
    flag(
        "--build", "also build silver and gold, setting aside rows that cannot be typed"
    ),
)
def adopt(context: Context, start: date | None, end: date | None, build: bool) -> None:
    """Mark externally written bronze partitions as complete."""
    for table in context.tables:
        _print_list(
            f"adopted {table.name}",
            adopt_folders(context.lake.bronze(table.name), start, end),
        )
    if build:
        _print_dates_summary(
            adopt_and_backfill(context.lake, start, end, context.tables)
        )


@command(
    date_argument("as_of"),
    argument(
        "--silver-days",
        type=int,
        help="how many days silver is kept (default: for ever)",
    ),
    argument(
        "--gold-days",
        type=int,
        help="how many days gold and the marts are kept (default: for ever)",
    ),
)
def expire(
    context: Context, as_of: date, silver_days: int | None, gold_days: int | None
) -> None:
    """Expire silver and gold partitions past their retention period. Bronze and the served date are retained."""
    retention_days = {
        name: days
        for name, days in ((SILVER, silver_days), (GOLD, gold_days))
        if days is not None
    }
    expired = retention.expire_dates(
        context.lake, as_of, retention_days, context.config.mart_names
    )
    _print_list("expired", (f"{name} {run_date}" for name, run_date in expired))


@command()
def leftovers(context: Context) -> None:
    """List orphaned lake paths that are safe to delete, one per line."""
    for path in retention.leftovers(context.lake):
        print(path)


@command(TABLE, RUN_DATE, flag("--strict", "fail instead of setting rows aside"))
def legacy(context: Context, table: str, run_date: date, strict: bool) -> None:
    """Stage a loosely typed legacy load, quarantining rows that cannot be cast to the schema."""
    stage_legacy_load(context.lake, table, run_date, strict)
    print(
        f"rows in quarantine: {context.lake.quarantine(f'stg_{table}').read(run_date).count()}"
    )


@command(flag("--dry-run", "only count the rows that would be affected"))
def erase(context: Context, dry_run: bool) -> None:
    """Erase accounts deleted at the source from bronze and rebuild the affected dates."""
    erasure_stats = erase_deleted_accounts(
        context.lake, context.source.read(context.config.table("users")), dry_run
    )
    affected_count = sum(stats.rows_affected for stats in erasure_stats)
    if dry_run:
        print(f"rows that would be erased or anonymised: {affected_count}")
        return
    print(f"rows erased or anonymised: {affected_count}")
    staged = {
        run_date
        for name in ("stg_users", "stg_orders")
        for run_date in context.lake.silver(name).folder_dates()
    }
    stage_legacy_loads(
        context.lake,
        sorted(staged.intersection(find_buildable_dates(context.lake))),
        context.tables,
    )
    rebuild_stale(context.lake, context.tables)
    if context.config.object_store:
        print(
            "the replaced files still hold these accounts; delete what 'leftovers' lists"
        )


@command(
    RUN_DATE,
    argument(
        "--into", default="dev", help="the environment to fill (default: %(default)s)"
    ),
    argument(
        "--share",
        type=float,
        default=0.1,
        help="the share of users (default: %(default)s)",
    ),
    flag("--replace", "also if that replaces a load which is no sample"),
)
def sample(
    context: Context, run_date: date, into: str, share: float, replace: bool
) -> None:
    """Ingest a sample of users, with all their orders, into a development environment."""
    target_lake = context.config.open_lake(context.spark, into, context.attempt)
    sample_environment(target_lake, context.source, run_date, share, replace)


# Querying and reporting


@command(*DATE_RANGE)
def status(context: Context, start: date | None, end: date | None) -> None:
    """Show which tables are missing, partially written or stale for each date."""
    for run_date, states in lake_status(
        context.lake, start, end, context.tables
    ).items():
        issues = [
            f"{name} {state}" for name, state in states.items() if state != "complete"
        ]
        _print_list(str(run_date), issues or ["complete"])


@command(RUN_DATE, *OUTPUT_OPTIONS)
def totals(context: Context, run_date: date, output: str | None, rows: int) -> None:
    """Show the size and revenue of all six tables for one date."""
    _write_or_show(day_totals(context.lake, run_date).drop("folder"), output, rows)


@command()
def publish(context: Context) -> None:
    """Register the complete partitions of the gold tables and configured marts in the Spark catalog."""
    context.catalog.publish()
    print(f"published in database {context.catalog.database}")


@command(
    argument("query", help=f"SQL, or one of {', '.join(DASHBOARDS)}"), *OUTPUT_OPTIONS
)
def sql(context: Context, query: str, output: str | None, rows: int) -> None:
    """Publish gold and run a SQL query or a named dashboard query against it."""
    context.catalog.publish()
    with discreet_errors():
        _write_or_show(
            AnalystSession(context.catalog).query(DASHBOARDS.get(query, query)),
            output,
            rows,
        )


@command(argument("name", nargs="?"), argument("folder", nargs="?"), *OUTPUT_OPTIONS)
def report(
    context: Context,
    name: str | None,
    folder: str | None,
    output: str | None,
    rows: int,
) -> None:
    """Run a built-in query on an export directory, or list the available queries."""
    queries = discover_queries()
    if name is None:
        for query_name, query in queries.items():
            print(f"{query_name}: {query.__doc__}")
    elif name not in queries or folder is None:
        raise ConfigError(
            "expected the name of a query and a folder; 'report' alone lists the names"
        )
    else:
        _write_or_show(queries[name](context.spark, folder), output, rows)


def _write_or_show(result: DataFrame, output: str | None, rows: int) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(rows, truncate=60)


def _run_stream(job: StreamJob, every: str | None) -> None:
    if every:
        job.run_forever(every)
    else:
        job.drain()


def _print_list(label: str, items: Iterable) -> None:
    print(f"{label}: {', '.join(map(str, items)) or 'none'}")


def _print_summary(result: layers.RunReport) -> None:
    _print_list("written", result.written)
    _print_list("failed checks", map(_check_name, result.failed_checks))


def _print_dates_summary(result: BackfillReport) -> None:
    _print_list("built", result.built)
    _print_list("up to date", result.up_to_date)
    _print_list("waiting", result.waiting)
    _print_list("refused by the gate", result.refused)
    _print_list("failed", result.failed)
    _print_list(
        "failed checks",
        (f"{_check_name(row)} on {row.snapshot_date}" for row in result.failed_checks),
    )
    result.raise_on_failure()


def _check_name(result: Row) -> str:
    return f"{result.table_name}.{result.column_name} {result.check_name}"
