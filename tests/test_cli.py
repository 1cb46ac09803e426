import shutil

import pytest

from ledgerloom.cli import main
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return str(
        write_tables(
            tmp_path_factory.mktemp("tables"), generate_edge_case_tables(seed=3)
        )
    )


def test_job_fails_on_rejected_request_unless_quarantine_is_enabled(
    tables, warehouse, capsys
):
    job_args = ["load-roster", "--tables", tables, "--warehouse", warehouse.root]
    assert main(job_args) == 1
    assert "Nothing was published" in capsys.readouterr().err
    assert warehouse.table_names() == []

    assert main([*job_args, "--on-error", "quarantine"]) == 0
    assert main(["list-tables", "--warehouse", warehouse.root]) == 0
    assert "quarantine.roster\nrecords.roster\n" in capsys.readouterr().out


def test_query_writes_parquet_to_new_output_directory(spark, tables, tmp_path):
    output_dir = str(tmp_path / "tax")
    query_args = ["query", "--name", "payroll.salary_tax"]
    assert main([*query_args, "--tables", tables, "--output", output_dir]) == 0
    assert spark.read.parquet(output_dir).columns == [
        "employee_id",
        "basic_salary",
        "tax",
    ]


def test_unknown_query_name_suggests_list_queries(tables, capsys):
    with pytest.raises(SystemExit, match="list-queries"):
        main(["query", "--name", "payrol.salary_tax", "--tables", tables])
    assert main(["list-queries"]) == 0
    assert "payroll.salary_tax " in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "published"),
    [
        ("post-payroll --on-error quarantine", "payroll.statements"),
        ("post-stock --on-error quarantine", "inventory.category_sheets"),
        ("post-exams --on-error quarantine", "exams.report_cards"),
        ("load-code-lists --on-error quarantine", "records.departments"),
        ("load-masters --on-error quarantine", "records.students"),
        ("load-texts --on-error quarantine", "records.documents"),
        ("load-grants", "access.user_roles"),
        ("train --name exam_fail_risk", "models.fail_risk.quality"),
    ],
)
def test_job_publishes_its_tables(tables, warehouse, command, published):
    assert (
        main([*command.split(), "--tables", tables, "--warehouse", warehouse.root]) == 0
    )
    assert not warehouse.read(published).isEmpty()


@pytest.mark.parametrize(
    ("command", "published"),
    [
        ("follow-stock", "inventory.ledger"),
        ("follow-flows", "inventory.hourly_flows"),
        ("follow-payroll", "payroll.payslips"),
        ("follow-exams", "exams.results"),
        ("follow-alerts", "alerts.feed"),
    ],
)
def test_stream_processes_available_inbox_files(
    tables, warehouse, tmp_path, command, published
):
    for table_name in ("stock_moves", "payroll_requests", "exam_requests"):
        (tmp_path / table_name).mkdir()
        shutil.copy(f"{tables}/{table_name}.parquet", tmp_path / table_name)
    path_args = [
        "--inbox",
        str(tmp_path),
        "--tables",
        tables,
        "--warehouse",
        warehouse.root,
    ]
    assert main([command, *path_args]) == 0
    assert not warehouse.read(published).isEmpty()


def test_ingested_feeds_are_queryable_with_sql(spark, warehouse, tmp_path, capsys):
    # Synthetic sales data with a single transaction.
    feeds = {
        "customers": '{"customer_id": 1}',
        "products": '{"product_id": 2}',
        "transactions": '{"customer_id": 1, "product_id": 2, "quantity": 3, "unit_price": 20000}',
    }
    for feed, line in feeds.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "first.json").write_text(line)
    commands = "refresh-sales merge-sales upsert-customers follow-daily-sales follow-transactions"
    for command in commands.split():
        assert (
            main([command, "--source", str(tmp_path), "--warehouse", warehouse.root])
            == 0
        )

    statement = """
        SELECT concat_ws(' ', salary_tax(daily_total), exam_grade(units_sold, 4),
                         stock_status((SELECT sum(quantity) FROM staging_unique_transactions)))
        FROM (TABLE vw_daily_sales INTERSECT TABLE production_daily_sales)"""
    assert main(["sql", "--statement", statement, "--warehouse", warehouse.root]) == 0
    assert "12000.00000000 B Low Stock" in capsys.readouterr().out
    assert (
        main(
            ["load-documents", "--source", str(tmp_path), "--warehouse", warehouse.root]
        )
        == 0
    )
    assert warehouse.read("raw.products").first().doc_no == 1


def test_feed_commands_report_skipped_hidden_files(warehouse, tmp_path):
    for feed in ("customers", "transactions", "products"):
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "a.json").write_text('{"customer_id": 1, "product_id": 1}')
    commands = (
        "merge-sales",
        "upsert-customers",
        "follow-daily-sales",
        "follow-transactions",
    )
    for hidden_file_count, command in enumerate(commands, 1):
        feed = "customers" if command == "upsert-customers" else "transactions"
        (tmp_path / feed / f"_{command}.json").write_text("{}")
        assert (
            main([command, "--source", str(tmp_path), "--warehouse", warehouse.root])
            == 0
        )
        assert warehouse.read("quarantine.skipped_files").count() == hidden_file_count
