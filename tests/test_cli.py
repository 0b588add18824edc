import pytest
from tillhouse.cli import main


def test_load_is_idempotent_and_queryable(spark, data_root, tmp_path, capsys):
    load_args = [
        "load",
        str(tmp_path),
        "--data",
        f"{data_root}/sf0.001",
        "--cycles",
        "2",
        "--load-id",
        "night",
    ]
    main(load_args)
    assert "quarantine, fact_orders" in capsys.readouterr().out
    main(load_args)
    assert "finished before" in capsys.readouterr().out
    main(["sql", str(tmp_path), "SELECT count(*) FROM dim_date"])
    assert "1169" in capsys.readouterr().out


def test_query_writes_parquet_output(spark, data_root, tmp_path):
    main(
        [
            "query",
            "warehouse_row_counts",
            f"{data_root}/sf0.001",
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 4


def test_export_fails_when_warehouse_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="No warehouse"):
        main(["export", str(tmp_path), f"{tmp_path}/reports"])
