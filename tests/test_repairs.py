"""Changed feeds, over-long pages, groups without a value, and text that CSV must not alter."""

import pytest
from pyspark.sql import functions as F

from claimflow.functions.columns import page_limit
from claimflow.functions.keys import assign_business_keys
from claimflow.operators import measures, recovery
from claimflow.plans.warehouse import Warehouse
from claimflow.sources import store


@pytest.fixture(scope="module")
def warehouse(spark, data_root):
    return Warehouse.from_folder(spark, f"{data_root}/sf0.001")


def test_keys_follow_a_feed_that_changes_within_a_session(spark, tmp_path):
    path = str(tmp_path / "feed")
    keyed = lambda: assign_business_keys(spark.read.parquet(path), "key", "K-", 3, ["id"]).orderBy("id").collect()
    spark.range(5).write.parquet(path)
    assert [r["key"] for r in keyed()] == [f"K-00{k}" for k in range(1, 6)]
    spark.range(2).write.mode("overwrite").parquet(path)
    assert [r["key"] for r in keyed()] == ["K-001", "K-002"]


def test_too_large_selections_raise(warehouse):
    with pytest.raises(ValueError):
        recovery.recovery_selection(warehouse, 1500)
    with pytest.raises(ValueError):
        page_limit(501, 500)


def test_claims_without_a_service_date_have_their_payment_lag(warehouse):
    paid = warehouse.payment_facts.join(warehouse.claims.where("date_of_service is null").select("claim_id"), "claim_id")
    want = paid.agg(F.avg("days_to_payment")).first()[0]
    found = measures.quality_measures(warehouse, by=["date_of_service"]).where("date_of_service is null").first()
    assert found["avg_days_to_payment"] == want


def test_csv_keeps_padded_empty_and_missing_text(spark, tmp_path):
    rows = [(1, "  padded "), (2, ""), (3, None)]
    store.write_dataset(spark.createDataFrame(rows, "id int, city string"), str(tmp_path / "out"), "csv")
    # A blank field is NULL and a quoted one empty text, if the reader has another word for NULL.
    found = spark.read.csv(str(tmp_path / "out"), header=True, schema="id int, city string", nullValue="NULL")
    assert sorted(map(tuple, found.collect())) == rows


def test_csv_gives_every_text_back(spark, tmp_path):
    """Made-up texts with line breaks, quotes, backslashes and padding, as a free text field may hold them."""
    texts = ["a\nb", "a\rb", "a\r\nb", "\n", "x\n", "\rx", 'say "hi"', '"', "b\\", '\\"x', "b\\\nc", " pad ", "", None, "a,b", "#c"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    store.write_dataset(table, str(tmp_path / "out"), "csv")
    found = store.read_dataset(spark, str(tmp_path / "out"), "csv", table.schema)
    assert dict(map(tuple, found.collect())) == dict(enumerate(texts)) and found.count() == len(texts)
