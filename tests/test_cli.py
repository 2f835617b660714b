import os

from emporium import cli


def test_catalog_covers_the_jobs():
    catalog = cli.job_catalog()
    for name in ("order_master_table", "late_delivery_rate", "daily_order_refresh", "streaming_order_upsert",
                 "copurchase_product_components", "late_delivery_model"):
        assert name in catalog


def test_query_writes_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "late")
    assert cli.main(["query", "late_delivery_rate", "--input", sf0001, "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == 1


def test_etl_then_publish_then_check(spark, sf0001, scratch, capsys):
    master, pub, ledger = (os.path.join(scratch, x) for x in ("master", "pub", "ledger"))
    assert cli.main(["etl", "--input", sf0001, "--output", master], spark=spark) == 0
    assert cli.main(["publish", "--master", master, "--output", pub, "--ledger", ledger], spark=spark) == 0
    assert cli.main(["check", "--master", master, "--output", pub, "--ledger", ledger], spark=spark) == 0
    assert "published rows" in capsys.readouterr().out


def test_unknown_query(spark, sf0001):
    assert cli.main(["query", "no_such_job", "--input", sf0001], spark=spark) == 2
