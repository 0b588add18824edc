"""Suggest categories for new products using naive Bayes on the words in the existing catalogue.

The model is a table of word counts per category, so neither the vocabulary nor the set of categories
has to fit in one machine's memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.groups import (
    join_group_summary,
    get_latest_per_key,
    get_top_n_per_group,
)
from tillhouse.scratch import materialize

# Dirichlet smoothing: each category gets this many pseudo-counts, distributed by catalogue-wide word frequency.
SMOOTHING_WORDS = 1000


def get_new_products(raw_products: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return the latest record for each product id that is not yet in `dim_product`."""
    records = raw_products.filter("id IS NOT NULL").withColumnRenamed(
        "id", "product_id"
    )
    return get_latest_per_key(records, ["product_id"], "pos").join(
        dim_product, "product_id", "left_anti"
    )


def suggest_categories(products: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add `suggested_category`, the most likely category given each product's title and description.

    Products with no known words fall back to the most common category. The result is null only if the catalogue
    has no categories.
    """
    labeled_products = catalogue.filter("category != ''")
    word_counts = materialize(
        _extract_words(labeled_products, "category")
        .groupBy("word", "category")
        .count(),
        "word_counts",
    )
    word_totals = word_counts.groupBy("word").agg(F.expr("sum(count) AS overall"))
    word_weights = join_group_summary(word_counts, word_totals, ["word"]).select(
        "word",
        "category",
        F.log1p(
            F.expr(f"count / overall / {SMOOTHING_WORDS}")
            * word_counts.agg(F.sum("count")).scalar()
        ).alias("evidence"),
    )
    category_totals = word_counts.groupBy("category").agg(F.expr("sum(count) AS size"))

    known_words = join_group_summary(
        _extract_words(products, "product_id"), word_totals, ["word"], "left_semi"
    )
    doc_lengths = known_words.groupBy("product_id").agg(F.expr("count(*) AS length"))
    matches = (
        join_group_summary(known_words, word_weights, ["word"])
        .groupBy("product_id", "category")
        .agg(F.expr("sum(evidence) AS evidence"))
    )
    scored = join_group_summary(matches, category_totals, ["category"]).join(
        doc_lengths, "product_id"
    )
    score_order = [
        F.expr(f"ln(size) + evidence - length * ln(size + {SMOOTHING_WORDS})").desc(),
        "category",
    ]
    predictions = get_top_n_per_group(
        scored, ["product_id"], score_order, 1
    ).selectExpr("product_id", "category AS _best")

    fallback_category = (
        labeled_products.groupBy("category")
        .count()
        .orderBy(F.desc("count"), "category")
        .limit(1)
        .select("category")
    )
    suggested = F.coalesce("_best", fallback_category.scalar())
    return (
        products.join(predictions, "product_id", "left")
        .withColumn("suggested_category", suggested)
        .drop("_best")
    )


def _extract_words(products: DataFrame, key_col: str) -> DataFrame:
    """Return (`key_col`, `word`) rows, with words deduplicated separately within each title and each description."""
    title_words, description_words = (
        F.array_distinct(
            F.regexp_extract_all(
                F.lower(F.ifnull(text_col, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
            )
        )
        for text_col in ("title", "description")
    )
    return products.select(
        key_col, F.explode(F.concat(title_words, description_words)).alias("word")
    )
