"""Test that lookup joins on a large batch scan each lookup table only once."""

from pyspark.sql.functions import col, udf

from foldsafe.functions.text import strip
from foldsafe.operators.joins import make_batch_lookup
from foldsafe.sources.batches import Batch


def test_chained_lookups_scan_each_table_once(spark, as_on_a_cluster):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda key: rows_read.add(1) or key, "long"
    ).asNondeterministic()
    batch = Batch.of(spark.range(40).select("id", (col("id") % 10).alias("key")))
    join_lookup = make_batch_lookup(batch, spread_by="id")
    result_df = batch.rows

    for name in "abc":
        lookup_df = spark.range(10).select(
            col("id").alias("key"), count_reads_udf("id").alias(name)
        )
        result_df = join_lookup(result_df, lookup_df, ["key"])

    assert sorted(result_df.collect()) == [
        (row_id, *[row_id % 10] * 4) for row_id in range(40)
    ]
    assert rows_read.value == 30


def test_strip_matches_python_str_strip(spark):
    texts = ["", " ", "a", "a b", " a", "a\t", "　a ", "é", "\x1fa\x7f", "😀 ", "a "]

    result_df = spark.createDataFrame(zip(texts), ["text"]).select(
        "text", strip(col("text"))
    )

    assert dict(result_df.collect()) == {text: text.strip() for text in texts}
