from fleetfolio.llm.__main__ import main
from tests.llm.texts import read_table_rows


def test_cli_runs_plan_and_writes_output(spark, tiny_dir, tmp_path):
    main(["page_texts", tiny_dir, f"{tmp_path}/texts"])
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(
        read_table_rows(tiny_dir, "pages")
    )
