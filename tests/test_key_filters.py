"""Tests for filtering rows before a shuffle when the key set is too large to broadcast."""

from pyspark.sql import functions as F

from riskloom.operators.joins import prefilter_by_keys, split_by_bloom_filter
from riskloom.sources.stored import KeyedTable
from tests.helpers import collect_rows


def test_bloom_filter_prunes_rows_for_large_key_set(spark, as_if_large):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 10).select(F.col("id").cast("int"))
    candidates, excluded = (
        {key for (key,) in collect_rows(part)}
        for part in split_by_bloom_filter(df, keys_df)
    )
    assert (
        candidates >= set(range(0, 20_000, 10))
        and excluded == set(range(20_000)) - candidates
    )
    assert prefilter_by_keys(df, keys_df).count() == len(candidates) < 2_100


def test_large_upsert_replaces_matching_rows_including_null_key(
    spark, as_if_large, tmp_path
):
    df = spark.range(100).selectExpr("nullif(id, 0) AS key", "id AS value")
    table = KeyedTable(spark, str(tmp_path), df.schema, ["key"])
    table.replace(df, None)
    table.upsert(df.filter("value % 10 = 0").withColumn("value", F.col("value") - 1))
    expected = [(key or None, key - (key % 10 == 0)) for key in range(100)]
    assert sorted(collect_rows(table.read()), key=repr) == sorted(expected, key=repr)
