"""Tests for configuration loading and CLI commands."""

from datetime import timedelta
from pathlib import Path

import pytest

from orecart.cli import main
from orecart.cli.commands import COMMANDS
from orecart.config import Config
from orecart.errors import ConfigError
from orecart.marts import MARTS
from orecart.reports import discover_queries
from orecart.sources.lake import Lake
from tests.support import (
    EXPORT_SCHEMAS,
    MONDAY,
    make_order,
    collect_sorted_rows,
    user,
    write_export,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command on a small export and returns its exit code and output."""
    write_export(
        tmp_path,
        shop_users=[user(1), user(2)],
        shop_orders=[make_order(1), make_order(2, 9, amount="2.50")],
    )
    config_path = tmp_path / "orecart.toml"
    config_path.write_text(f"""
        root = "{tmp_path}/lake"
        marts = ["sales_trend"]
        [sql_marts]
        doubled = "SELECT 2 * total_revenue AS twice FROM {{fct_daily_sales}}"
        [source]
        folder = "{tmp_path}"
        file_names = {{ users = "shop_users", orders = "shop_orders" }}
        """)

    def run_command(command_line, *extra_args):
        exit_code = main(
            ["--config", str(config_path), *command_line.split(), *extra_args]
        )
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_daily_run_can_be_resumed_and_queried(spark, run, tmp_path):
    exit_code, output = run("--environment Staging day 2026-08-03")
    assert (
        exit_code == 0 and "failed checks: stg_orders.user_id relationships" in output
    )
    assert "written: none" in run("--environment staging day 2026-08-03 --resume")[1]
    query = "SELECT total_revenue FROM fct_daily_sales"
    assert run(f"--environment staging sql --output {tmp_path}/out", query)[0] == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [(12.5,)]


def test_layers_run_separately_and_failures_set_exit_code(run):
    assert run("layer silver 2026-08-03") == (
        1,
        "orecart: bronze table users is not complete for 2026-08-03\n",
    )
    assert run("ingest 2026-08-03") == (0, "landed: users (2 rows), orders (2 rows)\n")
    assert run("layer silver 2026-08-03 --commands run") == (
        0,
        "written: stg_users, stg_orders\nfailed checks: none\n",
    )
    assert run("layer silver 2026-08-03 --commands test --enforce-checks")[0] == 1
    assert "user_exists" in run("gate")[1]
    assert run("watch")[0] == 0
    assert "refused by the gate: 2026-08-03" in run("backfill")[1]
    assert run("model stg_users 2026-08-03") == (
        0,
        "written: stg_users\nfailed checks: none\n",
    )
    assert run("model dim_users 2026-08-03")[0] == 1


def test_maintenance_commands(spark, run, tmp_path):
    for table in ("users", "orders"):
        assert run(f"catch-up {table} 2026-08-02 2026-08-03") == (
            0,
            "landed: 2026-08-03\n",
        )
    assert run("compact orders 2026-08-03") == (0, "compacted\n")
    assert run("refresh 2026-08-03") == (0, "applied: 2026-08-03\n")
    assert run("adopt") == (0, "adopted users: none\nadopted orders: none\n")
    assert "built: 2026-08-03" in run("backfill")[1]
    write_parquet(
        tmp_path / "shop_users.parquet", EXPORT_SCHEMAS["shop_users"], [user(2)]
    )
    assert run("sync 2026-08-04")[0] == 0
    assert run("erase") == (0, "rows erased or anonymised: 2\n")
    assert collect_sorted_rows(
        Lake(spark, f"{tmp_path}/lake").gold("dim_users").read(MONDAY), "user_id"
    ) == [(2,)]
    assert run("expire 2030-01-01 --silver-days 0 --gold-days 0") == (
        0,
        "expired: none\n",
    )
    assert run("leftovers") == (0, "")
    assert "is no sample" in run("sample 2026-08-03")[1]
    assert run("sample 2026-08-03 --replace")[0] == 0
    assert run("sample 2026-08-03 --into play --share 1")[0] == 0
    assert (
        Lake(spark, f"{tmp_path}/lake", "play").bronze("users").read(MONDAY).count()
        == 1
    )


def test_date_passes_quality_gate_after_quarantine_and_marts_are_queryable(run):
    run("ingest 2026-08-03")
    assert run("quarantine 2026-08-03") == (0, "rows in quarantine: 1\n")
    assert run("status") == (
        0,
        "2026-08-03: stg_users missing, dim_users missing, fct_daily_sales missing\n",
    )
    assert "true" in run("gate")[1]
    assert run("status") == (0, "2026-08-03: complete\n")
    assert "12.5" in run("totals 2026-08-03")[1]
    assert run("publish") == (0, "published in database dev_gold\n")
    assert run("marts 2026-08-03") == (0, "written: sales_trend, doubled\n")
    assert (
        "30.0"
        in run(
            "sql",
            "SELECT revenue + twice FROM sales_trend JOIN doubled USING (snapshot_date)",
        )[1]
    )


def test_history_and_audit_commands(run):
    run("ingest 2026-08-03")
    run("ingest 2026-08-05")
    assert run("history --end 2026-08-04")[1].count("2026-08-03") == 3
    assert "missing" in run("audit calendar orders")[1]
    assert "lookback_days" in run("audit late orders")[1]
    assert "differing_columns" in run("audit drift users")[1]
    assert (
        "built: 2026-08-05\n"
        in run("backfill --gold-only --start 2026-08-04 --select dim_users")[1]
    )
    assert (
        "2026-08-05: stg_users missing, stg_orders missing, fct_daily_sales missing\n"
        in run("status")[1]
    )
    assert run("legacy users 2026-08-03 --strict") == (0, "rows in quarantine: 0\n")


def test_stream_and_report_commands(run, tmp_path):
    assert run("stream fct_daily_sales") == (
        1,
        "orecart: streamed_fct_daily_sales needs an inbox of orders\n",
    )
    (tmp_path / "inbox").mkdir()
    write_parquet(
        tmp_path / "inbox/orders.parquet",
        EXPORT_SCHEMAS["shop_orders"],
        [make_order(1)],
    )
    assert (
        run(f"stream fct_daily_sales --orders {tmp_path}/inbox --max-bytes 1000000")[0]
        == 0
    )
    assert "sales_trend: " in run("report")[1]
    assert "12.5" in run(f"report sales_trend {tmp_path}")[1]
    assert run("report nonsense .")[0] == 1


def test_every_command_query_and_mart_is_documented():
    root = Path(__file__).parents[1]
    readme, query_docs = (
        (root / name).read_text(encoding="utf-8")
        for name in ("README.md", "docs/queries.md")
    )
    commands = [handler.__name__.replace("_", "-") for handler in COMMANDS]
    assert [name for name in commands if f"`{name}" not in readme] == []
    assert [
        name for name in [*discover_queries(), *MARTS] if f"`{name}`" not in query_docs
    ] == []


def test_example_config_reads_secrets_from_env_vars(spark, monkeypatch):
    config = Config.load(Path(__file__).parents[1] / "orecart.example.toml")
    assert config.table("orders").lookback == timedelta(hours=24)
    monkeypatch.delenv("SHOP_DB_USER", raising=False)
    with pytest.raises(ConfigError, match="SHOP_DB_USER"):
        config.open_source(spark)
    # Dummy credentials for testing only.
    monkeypatch.setenv("SHOP_DB_USER", "reader")
    monkeypatch.setenv("SHOP_DB_PASSWORD", "open$esame")
    assert config.open_source(spark).options == {
        "user": "reader",
        "password": "open$esame",
    }


def test_environment_resolves_from_env_var_with_default(spark, monkeypatch):
    config = Config("/lake", environment="${SHOP_STAGE:-dev}")
    monkeypatch.delenv("SHOP_STAGE", raising=False)
    assert config.open_lake(spark).environment == "dev"
    monkeypatch.setenv("SHOP_STAGE", " Prod ")
    assert config.open_lake(spark).environment == "prod"


@pytest.mark.parametrize(
    "tables",
    [
        '[{ key = "id" }]',
        '[{ name = " " }]',
        '[{ name = "users", colour = "red" }]',
        '[{ name = "users", incremental = true }]',
        '[{ name = "users", lookback_hours = -1 }]',
        '[{ name = "users" }, { name = "users" }]',
    ],
)
def test_rejects_invalid_table_config(tmp_path, tables):
    path = tmp_path / "orecart.toml"
    path.write_text(f'root = "/lake"\ntables = {tables}')
    with pytest.raises(ConfigError):
        Config.load(path)


def test_rejects_missing_source_config(spark):
    with pytest.raises(ConfigError, match="JDBC url"):
        Config("/lake").open_source(spark)
