"""Own-price elasticities from store sales, with the whole category to fall back on.

A least-squares fit with an intercept per product and store only needs the sums
of squares and products of the columns after each one's mean in that product
and store is taken off. Spark adds these up, per product and then per category;
what reaches Python is one small matrix for each fit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens import config

#: Directions of the feature space with less than this share of the greatest variance count as constant.
NEGLIGIBLE = 1e-13


def within_moments(panel: DataFrame, features: Sequence[str], target: str, keys: Sequence[str]) -> DataFrame:
    """Per product: ``n_rows`` and ``moments``, the sums of products of all pairs of centred columns.

    Columns are centred within ``keys``. The pairs are in the order of the
    upper triangle, the target last.
    """
    names = [*features, target]
    group = Window.partitionBy(*keys)
    centred = panel.select("product_id", *((F.col(name) - F.avg(name).over(group)).alias(name) for name in names))
    pairs = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    return centred.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_rows"), F.array(*pairs).alias("moments"))


def first_coefficient(moments: Column, n_features: int) -> Column:
    """Least-squares coefficient of the first feature, minimum-norm where features determine each other; null for null."""

    @F.pandas_udf("double")
    def solve(batch: pd.Series) -> pd.Series:
        upper = np.triu_indices(n_features + 1)
        found = []
        for values in batch:
            if values is None:
                found.append(None)
                continue
            matrix = np.zeros((n_features + 1, n_features + 1))
            matrix[upper] = values
            matrix = matrix + np.triu(matrix, 1).T
            inverse = np.linalg.pinv(matrix[:-1, :-1], rcond=NEGLIGIBLE, hermitian=True)
            found.append(float(inverse[0] @ matrix[:-1, -1]))
        return pd.Series(found, dtype="float64")

    return F.nanvl(solve(moments), F.lit(None).cast("double"))


def store_elasticities(panel: DataFrame, sales: DataFrame, min_rows: int = config.MIN_PANEL_ROWS,
                       features: Sequence[str] = config.FEATURES, target: str = config.TARGET) -> DataFrame:
    """Own-price elasticity of every product and category of ``sales``, from the store ``panel``.

    A product with ``min_rows`` panel rows or more has an elasticity of its
    own; any other gets the one that all products of its category share, or
    null where the category has no panel rows either.
    """
    products = within_moments(panel, features, target, ["product_id", "store_id"])
    pairs = sales.select("product_id", "category").distinct().join(products, "product_id", "left")
    n_moments = (len(features) + 1) * (len(features) + 2) // 2
    totals = [F.sum(F.col("moments")[i]) for i in range(n_moments)]
    categories = (pairs.where("moments is not null").groupBy("category").agg(F.array(*totals).alias("pooled"))
                  .select("category", first_coefficient(F.col("pooled"), len(features)).alias("category_elasticity")))
    enough = F.col("n_rows") >= min_rows
    own = first_coefficient(F.when(enough, F.col("moments")), len(features))
    joined = pairs.withColumn("own", own).join(categories, "category", "left")
    source = F.when(F.col("own").isNotNull(), "product").when(F.col("category_elasticity").isNotNull(), "category")
    return joined.select("product_id", "category", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "category_elasticity",
                         F.coalesce("own", "category_elasticity").alias("price_elasticity"), source.alias("source"))
