from conftest import assert_matches_sql
from tabsmith.plans import outputs
from tabsmith.session import scratch_path

WRITE_OUTPUTS_SQL = """
WITH long AS (SELECT basket_id, item FROM (SELECT basket_id, bread, milk, eggs, butter, jam, coffee, sugar, biscuits, apples,
               pasta, tomato_sauce, cheese, rice, truffle_oil FROM baskets)
              UNPIVOT (v FOR item IN (bread, milk, eggs, butter, jam, coffee, sugar, biscuits, apples, pasta, tomato_sauce,
                                      cheese, rice, truffle_oil)) WHERE v = 1)
SELECT b.basket_id, coalesce((SELECT array_to_string(list_sort(list(item)), ', ') FROM long l
                              WHERE l.basket_id = b.basket_id), '') AS items_text
FROM baskets b
"""


def test_written_files_read_back(spark, sf001):
    out_dir = scratch_path(spark, "write-test")
    first = outputs.write_outputs(spark, sf001, out_dir)
    assert_matches_sql(first, WRITE_OUTPUTS_SQL, sf001)
    n = first.count()
    # Writing again to the same folder replaces the earlier output.
    again = outputs.write_outputs(spark, sf001, out_dir)
    assert_matches_sql(again, WRITE_OUTPUTS_SQL, sf001)
    js = spark.read.json(f"{out_dir}/transactions_json")
    assert js.count() == n and dict(js.dtypes)["items"] == "array<string>"
