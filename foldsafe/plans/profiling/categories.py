"""Profile the text and categorical columns of the manifests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, struct, try_divide

from foldsafe.functions import passengers as P
from foldsafe.functions.reshape import melt
from foldsafe.functions.text import to_category
from foldsafe.operators.categories import (
    count_duplicates,
    rates_by_segment,
    top_n_per_group,
)
from foldsafe.operators.ordering import with_row_number
from foldsafe.session import map_concurrently
from foldsafe.settings import ID, LABEL
from foldsafe.sources.schemas import DATASETS
from foldsafe.sources.small import create_names_df
from foldsafe.sources.tables import filter_dataset, read_pooled, read_table, read_train

TEXT_COLUMNS = ("full_name", "sex", "ticket", "cabin", "embarked")
COMPARED_CATEGORIES = ("sex", "pclass", "embarked")

TABLE_KEYS = {
    "train_passengers": [ID],
    "test_passengers": [ID],
    "manifest_updates": [ID],
    "test_scores": [ID, "bag"],
    "submission_rows": ["file_name", ID],
}


def compare_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of sex, class and port between train and test."""
    pooled_df = read_pooled(spark, data_dir)
    categories = {name: to_category(col(name)) for name in COMPARED_CATEGORIES}
    counts = (
        pooled_df.select("dataset", melt(categories, "column_name", "category"))
        .groupBy("column_name", "category")
        .agg(*[count_if(col("dataset") == d).alias(f"n_{d}") for d in DATASETS])
    )
    row_counts = {
        d: filter_dataset(pooled_df, d).agg(count("*")).scalar() for d in DATASETS
    }
    return counts.withColumns(
        {f"{d}_share": try_divide(f"n_{d}", row_counts[d]) for d in DATASETS}
    )


def text_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, distinct count and most frequent value of each text column."""
    melted_df = read_train(spark, data_dir).select(
        melt(TEXT_COLUMNS, "column_name", "value")
    )
    summary = (
        melted_df.dropna()
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_known"),
            count("*").alias("n_distinct"),
            F.min(struct(-col("n"), "value"))["value"].alias("top_value"),
            F.max("n").alias("top_count"),
        )
    )
    column_names_df = create_names_df(spark, "column_name", TEXT_COLUMNS)
    return column_names_df.join(summary, "column_name", "left").fillna(0)


def top_values(spark: SparkSession, data_dir: str, n_top: int = 20) -> DataFrame:
    """Rank the top N tickets, cabins and ticket prefixes, and all titles and decks, by count."""
    train_df = read_train(spark, data_dir)
    ticket = col("ticket")
    cabin = col("cabin")

    def count_values(**columns) -> DataFrame:
        melted_df = train_df.select(melt(columns, "subject", "category"))
        return melted_df.groupBy("subject", "category").agg(count("*").alias("n_rows"))

    rank_order = [desc("n_rows"), "category"]
    high_cardinality_df = count_values(
        ticket=ticket,
        cabin=to_category(cabin),
        ticket_prefix=P.extract_ticket_letters(ticket),
    )
    low_cardinality_df = count_values(
        title=P.extract_raw_title(col("full_name")), deck=P.extract_raw_deck(cabin)
    )
    ranked_df = top_n_per_group(
        high_cardinality_df, ["subject"], rank_order, n_top
    ).unionByName(
        with_row_number(low_cardinality_df, ["subject"], rank_order, "rank_no")
    )
    return ranked_df.withColumn("rank_no", col("rank_no").cast("int"))


def survival_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by sex, class, port, deck, title and family size."""
    segments = {name: col(name) for name in COMPARED_CATEGORIES} | {
        "deck": P.extract_raw_deck(col("cabin")),
        "title": P.extract_raw_title(col("full_name")),
        "family_size": P.family_size(),
    }
    rates = rates_by_segment(read_train(spark, data_dir), segments, col(LABEL) == 1)
    return rates.withColumnsRenamed({"n_hits": "n_survived", "rate": "survival_rate"})


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and keys per table, before downstream steps assume unique keys."""

    def count_table_duplicates(table_name: str) -> DataFrame:
        duplicate_counts = count_duplicates(
            read_table(spark, data_dir, table_name), TABLE_KEYS[table_name]
        )
        return duplicate_counts.select(lit(table_name).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, count_table_duplicates, TABLE_KEYS),
    )
