"""Test the daily CLI workflow end to end."""

from __future__ import annotations

import pytest

from footfall.cli import main
from footfall.quality.rules import InRange, NotNull
from footfall.quality.suites import SuiteStore
from footfall.sources.dataset import read_table
from footfall.statements import statement
from tests.support import assert_same_rows, write_files


def test_daily_load_supports_ad_hoc_sql(spark, samples, tmp_path, capsys):
    input_path = f"{samples}/sf0.001/incoming_events.parquet"
    warehouse_args = f"{tmp_path}/warehouse --database cli_daily"
    main(f"validate {input_path} {warehouse_args} {tmp_path}/pages".split(), spark)
    main(f"deliver {input_path} {warehouse_args}".split(), spark)
    main(f"consolidate {warehouse_args}".split(), spark)
    assert "Loaded the delivery of 2024-03-06" in capsys.readouterr().out
    assert len(list(tmp_path.glob("pages/*.html"))) == 1

    query = """
        SELECT EXTRACT(hour FROM timestamp) >= 0 AS timed, COUNT(*)::FLOAT / NULLIF(COUNT(*), 0)
        FROM cli_daily.events WHERE date < CURRENT_DATE - INTERVAL '1 days' GROUP BY 1
    """
    main([*f"sql {warehouse_args} --output {tmp_path}/answer".split(), query], spark)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/answer"), [(True, 1.0)])


@pytest.mark.parametrize(("body", "status"), [("[]", 0), ("[{}]", 1)])
def test_check_exit_code_reflects_validation_result(spark, tmp_path, body, status):
    exports_dir = write_files(tmp_path / "in", {"batch.json": body})
    assert main(["check", exports_dir, str(tmp_path / "suites")], spark) == status


def test_check_loads_saved_suites_by_name_without_modifying_them(spark, tmp_path):
    exports_dir = write_files(tmp_path / "in", {"a": '[{"price": 3}]'})
    suites_dir = str(tmp_path / "suites")
    SuiteStore(spark, suites_dir).save("prices", [InRange("price", 1, 5)])
    SuiteStore(spark, suites_dir).save("places", [NotNull("location.city")])
    files_before = set(tmp_path.rglob("*"))
    assert main(["check", exports_dir, suites_dir, "--suite", "prices"], spark) == 0
    assert (
        main(
            [
                "check",
                exports_dir,
                suites_dir,
                "--suite",
                "prices",
                "--suite",
                "places",
            ],
            spark,
        )
        == 1
    )
    with pytest.raises(FileNotFoundError, match="unheard_of"):
        main(["check", exports_dir, suites_dir, "--suite", "unheard_of"], spark)
    assert set(tmp_path.rglob("*")) == files_before


def test_publish_and_ingest_accept_stream_format_options(spark, awkward_dir, tmp_path):
    stream_args = "--format json --option compression=gzip --batch-records 100000"
    events_df = (
        read_table(spark, awkward_dir, "store_events").filter("user_id != ''").limit(20)
    )
    events_df.write.parquet(f"{tmp_path}/events")
    main(f"publish {tmp_path}/events {tmp_path}/stream {stream_args}".split(), spark)
    main(f"ingest {tmp_path}/stream {tmp_path}/landing {stream_args}".split(), spark)
    assert spark.read.text(f"{tmp_path}/landing/lake").count() == 20


def test_drift_and_query_commands_print_results(spark, awkward_dir, capsys):
    table_paths = [
        f"{awkward_dir}/{name}.parquet" for name in ("store_events", "baseline_events")
    ]
    main(["drift", *table_paths], spark)
    main(["query", "report_funnel", awkward_dir], spark)
    stdout = capsys.readouterr().out
    assert "category_kl_divergence" in stdout and "Add to Cart" in stdout
