"""End-to-end CLI tests, from an empty landing directory to the report. All records are synthetic."""

from pathlib import Path

import pytest

from paystrata import cli
from paystrata.plans.policy import PolicyError
from paystrata.plans.tables import KPI_MART, SILVER
from tests.builders import (
    HEADER,
    at,
    write_landing_files,
    status_change,
    make_status_changes_df,
    record,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_command(*args):
        options = cli.parse_args(list(map(str, args)))
        options.run(spark, options)
        return capsys.readouterr().out

    return run_command


def test_builds_updates_and_reports_on_warehouse(spark, run, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_args = ("--warehouse", warehouse.folder.root)

    def get_april_revenue():
        kpis_df = warehouse.table(KPI_MART).read().filter("txn_date = '2025-04-01'")
        return collect_sorted_rows(kpis_df.select("daily_revenue_usd"))

    batches = run("generate", landing_dir, "--days", 2, "--per-day", 200)
    assert batches.split() == ["batch_2024-01-01", "batch_2024-01-02"]
    run("build", landing_dir, *warehouse_args)

    write_landing_files(
        landing_dir, {"late/a.csv": [HEADER, record("1"), record("2", amount="$5")]}
    )
    assert "files_loaded=1" in run("update", landing_dir, *warehouse_args)
    assert get_april_revenue() == [(10,)]
    run("repair", *warehouse_args)
    assert get_april_revenue() == [(15,)]
    assert run("compact", SILVER, *warehouse_args).split() == ["2025-04-01"]
    feed_path = str(tmp_path / "feed")
    make_status_changes_df(
        spark, status_change(1, "1", "voided", at("2025-04-02"))
    ).write.parquet(feed_path)
    run("notices", feed_path, *warehouse_args)
    assert get_april_revenue() == [(5,)]

    report = run("report", *warehouse_args)
    assert all(
        part in report
        for part in ("402", "pass_rate_pct", "dq_valid_amount", "peak_date")
    )
    assert "replace_days" in run("history", SILVER, *warehouse_args)
    assert "top_category" in run("show", KPI_MART, *warehouse_args)


def test_check_audit_and_withdraw_with_custom_policy(run, warehouse, tmp_path):
    files = {
        "day1/a.csv": [
            HEADER,
            record("yen", amount="500", currency="JPY"),
            record("big"),
            "1,cut",
        ],
        "day1/b.csv": [HEADER, record("small", amount="1")],
        "day1/odd.csv": ["id", "1"],
    }
    landing_dir = write_landing_files(tmp_path / "in", files)
    warehouse_args = ("--warehouse", warehouse.folder.root)
    findings = run("check", landing_dir)
    assert all(
        part in findings for part in ("day1/odd.csv", "mismatch", "1,cut", "short")
    )
    policy_args = ("--rule", "dq_small=amount_usd <= 5", "--rate", "JPY=0.01")
    assert "dropped_copies" in run("audit", landing_dir, *warehouse_args, *policy_args)
    with pytest.raises(PolicyError):
        run("update", landing_dir, *warehouse_args, "--rate", "JPY=0.02")
    run("withdraw", "day1/b.csv", *warehouse_args)
    assert collect_sorted_rows(
        warehouse.table(SILVER).read().select("transaction_id")
    ) == [("yen",)]


def test_build_loads_policy_from_tables_and_writes_layers_to_catalog(
    spark, run, odd_dir, tmp_path
):
    landing_dir = write_landing_files(tmp_path / "in", {"a.csv": [HEADER, record("1")]})
    policy_args = (
        "--rules",
        f"{odd_dir}/dq_rules.parquet",
        "--rates",
        f"{odd_dir}/fx_rates.parquet",
    )
    run(
        "build",
        landing_dir,
        "--schema",
        "from_the_shell",
        "--format",
        "orc",
        *policy_args,
    )
    quarantine_df = spark.table("from_the_shell.silver_quarantine")
    assert collect_sorted_rows(quarantine_df.select("check_big", "check_short")) == [
        (True, False)
    ]


def test_export_overwrites_managed_table_and_schema(spark, run, warehouse):
    options = ("--warehouse", warehouse.folder.root, "--format", "orc")
    for df in (spark.range(3), spark.range(2).selectExpr("string(id) AS text")):
        warehouse.table("t").overwrite(df)
        assert run("export", "t", "exports.t", *options) == f"{df.count()} rows\n"
    assert collect_sorted_rows(spark.table("exports.t")) == [("0",), ("1",)]


def test_named_query_prints_or_writes_results(spark, run, odd_dir, tmp_path):
    assert "top_merchants\n    The ten merchants" in run("describe")
    assert "Hot Shop" in run("query", "top_merchants", odd_dir)
    run("query", "top_merchants", odd_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        cli.parse_args(["query", "no_such_query", "anywhere"])


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.get_named_queries() if f"`{name}`" not in readme] == []
