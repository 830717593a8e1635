import os

import pytest

from panelkit.__main__ import main
from panelkit.sources.catalog import create_typed_tables
from tests.compare import data_dir


def test_cli_writes_a_job_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "options")
    main(["entity_options", data_dir("sf0.001"), "--output", out])
    names = [r.Country_name for r in spark.read.parquet(out).orderBy("position").collect()]
    assert names == sorted(names) and names


def test_cli_refresh_writes_tables_to_a_chosen_place(spark, scratch_dir):
    out = os.path.join(scratch_dir, "refresh")
    main(["full_refresh", data_dir("sf0.001"), "--tables", out, "--database", "cli_panel", "--output", f"{out}_counts"])
    counts = {r["table_name"]: r["rows"] for r in spark.read.parquet(f"{out}_counts").collect()}
    stored = spark.read.parquet(os.path.join(out, "star", "cases_fact")).count()
    assert counts["cases_fact"] == stored > 0
    assert spark.sql("SELECT count(*) AS n FROM cli_panel.cases_fact").first().n == stored
    # Over the tables just registered it works again; an existing folder or a table with its own data is left alone.
    create_typed_tables(spark, "cli_panel", f"{out}/star")
    with pytest.raises(SystemExit):
        main(["entity_options", data_dir("sf0.001"), "--output", out])
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_owned")
    spark.range(3).write.saveAsTable("cli_owned.cases_fact")
    with pytest.raises(ValueError):
        create_typed_tables(spark, "cli_owned", f"{out}/star")
    assert spark.table("cli_owned.cases_fact").count() == 3
