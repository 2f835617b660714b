import os

import pytest
from pyspark.errors import StreamingQueryException

from emporium.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from emporium.streaming.intake import control_totals, take_in_extracts


def _write(folder, table, name, lines):
    with open(os.path.join(folder, f"{table}.csv", name), "w", newline="", encoding="utf-8") as f:
        f.write("\n".join([",".join(c.name for c in RAW_SCHEMAS[table]), *lines, ""]))


@pytest.fixture()
def extracts(scratch):
    folder = os.path.join(scratch, "extracts")
    for table in RAW_TABLES:
        os.makedirs(os.path.join(folder, f"{table}.csv"))
        _write(folder, table, "first.csv", [])
    return folder


def test_each_file_counts_once_and_text_stays_exact(spark, scratch, extracts):
    root = os.path.join(scratch, "tables")
    # Made up for the test: text with line breaks, quotes and outer spaces, empty text and NULL.
    _write(extracts, "order_reviews", "a.csv", ['r1,o1,5,"",  "two\nlines, ""quoted"" é ",,2023-01-01 00:00:00'.replace(',  "', ',"  ')])
    _write(extracts, "sellers", "a.csv", ["s1,01001,São Paulo,SP", "s1,01001,São Paulo,SP"])
    take_in_extracts(spark, extracts, root, max_files=1)
    _write(extracts, "order_payments", "b.csv", ["o1,1,voucher,1,12.5", "o1,2,,0,x"])
    _write(extracts, "sellers", "b.csv", ["s2,00007,,RJ"])
    tables = take_in_extracts(spark, extracts, root)
    review = tables["order_reviews"].collect()
    assert [tuple(r) for r in review] == [
        ("r1", "o1", 5, "", '  two\nlines, "quoted" é ', None, "2023-01-01 00:00:00")]
    assert sorted(map(tuple, tables["sellers"].collect()), key=str) == [
        ("s1", "01001", "São Paulo", "SP")] * 2 + [("s2", "00007", None, "RJ")]
    totals = {r.table_name: tuple(r)[1:] for r in control_totals(take_in_extracts(spark, extracts, root)).collect()}
    assert totals["order_payments"] == (2, 2, 11) and totals["sellers"] == (3, 1, 2 * 18 + 9) and totals["products"] == (0, 0, 0)


def test_a_file_with_other_columns_is_not_taken_in(spark, scratch, extracts):
    with open(os.path.join(extracts, "sellers.csv", "odd.csv"), "w") as f:
        f.write("seller_id,seller_state,seller_city,seller_zip_code_prefix\ns1,SP,x,01001\n")
    with pytest.raises(StreamingQueryException):
        take_in_extracts(spark, extracts, os.path.join(scratch, "tables"))
