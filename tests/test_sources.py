import os

import pytest

from emporium.sources.tables import RawTables, bind_by_name, read_csv_table, read_table


def test_extra_columns_pass_through_and_bind_by_name(spark, scratch):
    # Columns out of order, one extra, one declared column missing.
    df = spark.createDataFrame([("7", "S1", "x", "01037")], "seller_state string, seller_id string, note string, seller_zip_code_prefix string")
    path = os.path.join(scratch, "sellers.parquet")
    df.write.parquet(path)
    wide = read_table(spark, scratch, "sellers", extra_columns=True)
    assert wide.columns == ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "note"]
    row = wide.collect()[0]
    assert (row.seller_id, row.seller_zip_code_prefix, row.seller_city, row.seller_state) == ("S1", "01037", None, "7")
    narrow = RawTables(spark, scratch).sellers
    assert narrow.columns == ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
    assert narrow.collect()[0].seller_zip_code_prefix == "01037"


def test_mismatched_types_are_cast_by_name(spark):
    from emporium.sources.schemas import RAW_SCHEMAS
    df = spark.createDataFrame([("a", "12.5", "x")], "order_id string, price string, order_item_id string")
    out = bind_by_name(df, RAW_SCHEMAS["order_items"]).collect()[0]
    assert out.price == 12.5 and out.order_item_id is None


def test_csv_keeps_multiline_quoted_comments_and_zip_zeros(spark, scratch):
    # A made-up review with a comma, doubled quotes and a line break inside quotes.
    text = ('review_id,order_id,review_score,review_comment_title,review_comment_message,'
            'review_creation_date,review_answer_timestamp\n'
            'r1,o1,5,,"great, ""really""\nfast",2023-01-01 00:00:00,2023-01-02 10:00:00\n'
            'r2,o2,1,t,,2023-01-03 00:00:00,\n')
    path = os.path.join(scratch, "order_reviews.csv")
    open(path, "w").write(text)
    rows = read_csv_table(spark, path, "order_reviews").orderBy("review_id").collect()
    assert len(rows) == 2
    assert rows[0].review_comment_message == 'great, "really"\nfast'
    assert rows[0].review_score == 5
    zpath = os.path.join(scratch, "customers.csv")
    open(zpath, "w").write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\nc1,u1,01037,sao paulo,SP\n")
    assert read_csv_table(spark, zpath, "customers").collect()[0].customer_zip_code_prefix == "01037"


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_csv_extracts_give_the_same_master_table(spark, request, which, scratch):
    sf0001 = request.getfixturevalue(which)
    import pyarrow.csv as pcsv
    import pyarrow.parquet as pq

    from emporium.plans import orders
    from emporium.sources.schemas import RAW_TABLES
    for name in RAW_TABLES:
        pcsv.write_csv(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), os.path.join(scratch, f"{name}.csv"))
    from_csv = orders.order_master_table_job(spark, scratch)
    from_parquet = orders.order_master_table_job(spark, sf0001)
    assert from_csv.schema == from_parquet.schema
    assert sorted(map(repr, from_csv.collect())) == sorted(map(repr, from_parquet.collect()))


def test_small_operators(spark):
    from emporium.operators.profiling import table_shape
    from emporium.operators.relational import fill_defaults, rename_columns, sort_desc
    df = spark.createDataFrame([("a", None, 3), ("b", 2, None), ("c", 2, 1)], "k string, x int, y int")
    assert [tuple(r) for r in fill_defaults(df, {"x": 0}).collect()] == [("a", 0, 3), ("b", 2, None), ("c", 2, 1)]
    assert rename_columns(df, {"key": "k", "value": "x"}).columns == ["key", "value"]
    assert [r.k for r in sort_desc(df, "x", "k").collect()] == ["b", "c", "a"]
    shape = table_shape(df, "t").collect()[0]
    assert (shape.n_rows, shape.n_cols, shape.columns) == (3, 3, ["k", "x", "y"])
