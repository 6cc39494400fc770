import pytest

from pricelens import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name, settings: spark)


def test_passes_options_to_job(spark, built_tables, output, capsys):
    cli.main(
        [
            "product_number_sample",
            "--data",
            built_tables,
            "--output",
            output,
            "--sample-size",
            "3",
        ]
    )
    assert spark.read.parquet(f"{output}/results/product_number_sample").count() == 3
    assert "3 rows" in capsys.readouterr().out


def test_jobs_can_read_upstream_job_output(spark, built_tables, output):
    def run_job(job, **paths):
        base_inputs = {
            name: f"{built_tables}/{name}.parquet"
            for name in ("shop_pages", "rival_pages", "rival_sites")
        }
        cli.main(
            [
                job,
                "--output",
                output,
                *(
                    f"--input={name}={path}"
                    for name, path in (base_inputs | paths).items()
                ),
            ]
        )
        return spark.read.parquet(f"{output}/results/{job}")

    run_job("catalogue_discovery")
    products_df = run_job(
        "product_detail_scrape", catalogue_rows=f"{output}/catalogue.csv"
    )
    assert "Intérieur, kit" in {row.product_name for row in products_df.collect()}
    prices_df = run_job("competitor_number_lookup", product_rows=f"{output}/products")
    assert dict(prices_df.drop("url").collect()) == {
        "0012345": "\n $18.00 ",
        "AB-100200": "$25",
        "K 77/9+x": None,
    }


def test_preserves_extra_price_list_columns(spark, tmp_path, output):
    (tmp_path / "prices.csv").write_text(
        "BRAND,OEMSKU,DESCRIPTION,Net Weight\nAcme,01,Pad,2\nAcme,02,Pad,3\n"
    )
    cli.main(
        [
            "unique_product_names",
            f"--input=price_list={tmp_path}/prices.csv",
            "--output",
            output,
        ]
    )
    named_df = spark.read.csv(f"{output}/named_price_list.csv", header=True)
    assert dict(named_df.select("modified_name", "Net Weight").collect()) == {
        "Pad - 01": "2",
        "Pad - 02": "3",
    }


def test_missing_table_error_includes_table_name(tmp_path, output):
    with pytest.raises(SystemExit, match="shop_pages is not at"):
        cli.main(["catalogue_discovery", "--data", str(tmp_path), "--output", output])


@pytest.mark.parametrize(
    "arguments", [["--input", "prices=x"], ["--input", "price_list"], ["--seed", "one"]]
)
def test_rejects_invalid_arguments_before_running_job(arguments):
    with pytest.raises(SystemExit):
        cli.main(["product_number_sample", "--output", "unused", *arguments])
