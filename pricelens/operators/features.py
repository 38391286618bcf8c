"""Product keys, week calendar and the weekly demand panel.

The panel is the modelling table: one row per product and week with summed
demand, the average price, pandemic/drought/season controls, logs and lags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions.calendar import week_start
from pricelens.functions.text import product_key


def create_product_id(df: DataFrame, product_name_col: str = "product_name",
                      specification_col: str = "specification",
                      product_id_col: str = "product_id") -> DataFrame:
    """Add the normalised product key built from name and specification."""
    return df.withColumn(product_id_col, product_key(F.col(product_name_col), F.col(specification_col)))


def product_key_map(lines: DataFrame) -> DataFrame:
    """Every raw (name, specification) pair with its key, line count and variants.

    ``n_variants`` counts how many distinct raw pairs share the key, which
    shows spelling variants being merged (and accidental collisions).
    """
    pairs = (lines.groupBy("product_name", "specification")
             .agg(F.count(F.lit(1)).alias("n_lines"))
             .transform(create_product_id))
    variants = Window.partitionBy("product_id")
    return pairs.select(
        "product_name", "specification", "product_id", "n_lines",
        F.count(F.lit(1)).over(variants).alias("n_variants"),
    )


def add_week_id(df: DataFrame, date_col: str = "invoice_date",
                week_end: str = config.WEEK_END_DAY) -> DataFrame:
    """Add ``week_start_date`` and a 1-based ``week_id``.

    Ids count weeks from the earliest week of the whole table and never
    reset, so a product's missing weeks leave gaps. The earliest date is a
    scalar subquery: one extra pass over the date column only.
    """
    first = df.agg(F.min(date_col).alias("_first_day")).select(
        week_start(F.col("_first_day"), week_end)).scalar()
    start = week_start(F.col(date_col), week_end)
    return df.withColumns({
        "week_start_date": start,
        "week_id": (F.datediff(start, first) / F.lit(7)).cast("long") + F.lit(1),
    })


def week_calendar(lines: DataFrame, date_col: str = "invoice_date",
                  week_end: str = config.WEEK_END_DAY) -> DataFrame:
    """One row per distinct sales date with its week start, week id and line count.

    The lines are scanned once; the first week comes from a window over the
    per-day table, whose size is bounded by the calendar, not the data.
    """
    per_day = lines.groupBy(F.col(date_col).alias("invoice_date")).agg(F.count(F.lit(1)).alias("n_lines"))
    start = week_start(F.col("invoice_date"), week_end)
    first = F.min(start).over(Window.partitionBy())
    with_start = per_day.withColumn("week_start_date", start)
    return with_start.select(
        "invoice_date", "week_start_date",
        ((F.datediff("week_start_date", first) / F.lit(7)).cast("long") + F.lit(1)).alias("week_id"),
        "n_lines")


def add_seasonality(df: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """Overwrite ``month`` from the date and add ``month_sin``/``month_cos`` of 2*pi*month/12."""
    month = F.month(F.col(date_col)).cast("long")
    angle = F.lit(2.0) * F.pi() * month / F.lit(12.0)
    return df.withColumns({"month": month, "month_sin": F.sin(angle), "month_cos": F.cos(angle)})


def add_covid_flag(df: DataFrame, date_col: str = "invoice_date", start: str = config.COVID_START,
                   end: str = config.COVID_END) -> DataFrame:
    """``covid_flag`` = 1 for dates in [start, end], else 0."""
    d = F.col(date_col)
    inside = d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return df.withColumn("covid_flag", F.when(inside, F.lit(1)).otherwise(F.lit(0)).cast("long"))


def add_drought_flag(df: DataFrame, date_col: str = "invoice_date",
                     drought_years: Sequence[int] = config.MODEL_DROUGHT_YEARS) -> DataFrame:
    """``drought_flag`` = 1 in the listed years, else 0."""
    listed = F.year(F.col(date_col)).isin(*drought_years)
    return df.withColumn("drought_flag", F.when(listed, F.lit(1)).otherwise(F.lit(0)).cast("long"))


def weekly_aggregation(df: DataFrame, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Roll lines up to ``keys`` and week_id.

    Sums quantity and revenue; ``avg_price`` is the unweighted mean line price;
    ``covid_flag`` the max flag; ``drought_index`` the mean flag; seasonality
    the mean of the line values. Partial aggregation before the shuffle keeps
    a hot product from landing whole on one task.
    """
    return df.groupBy(*keys, "week_id").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.avg("selling_price").alias("avg_price"),
        F.max("covid_flag").alias("covid_flag"),
        F.avg("drought_flag").alias("drought_index"),
        F.avg("month_sin").alias("month_sin"),
        F.avg("month_cos").alias("month_cos"),
    )


def prepare_elasticity_features(df: DataFrame) -> DataFrame:
    """Keep weeks with positive demand and price; add natural logs ``log_q``, ``log_p``."""
    kept = df.filter((F.col("quantity") > 0) & (F.col("avg_price") > 0))
    return kept.withColumns({"log_q": F.ln(F.col("quantity").cast("double")), "log_p": F.ln("avg_price")})


def lag_columns(price_lags: Sequence[int] = config.PRICE_LAGS,
                demand_lags: Sequence[int] = config.DEMAND_LAGS) -> list[str]:
    """Names of the lag columns ``add_lagged_features`` creates."""
    return [f"log_p_lag{k}" for k in price_lags] + [f"log_q_lag{k}" for k in demand_lags]


def add_lagged_features(df: DataFrame, price_lags: Sequence[int] = config.PRICE_LAGS,
                        demand_lags: Sequence[int] = config.DEMAND_LAGS,
                        keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Per ``keys`` in week order, lag ``log_p`` and ``log_q`` by kept rows (not calendar weeks)."""
    w = Window.partitionBy(*keys).orderBy("week_id")
    cols = {f"log_p_lag{k}": F.lag("log_p", k).over(w) for k in price_lags}
    cols.update({f"log_q_lag{k}": F.lag("log_q", k).over(w) for k in demand_lags})
    return df.withColumns(cols)


def drop_na_lags(df: DataFrame, lag_cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows lacking any lag value (the first rows of each product)."""
    return df.dropna(subset=list(lag_cols or lag_columns()))


PANEL_COLUMNS = (
    "product_id", "week_id", "quantity", "revenue", "avg_price", "covid_flag",
    "drought_index", "month_sin", "month_cos", "log_q", "log_p",
    "log_p_lag1", "log_p_lag2", "log_q_lag1",
)


def _weekly_rollup(lines: DataFrame, date_col: str, covid_start: str, covid_end: str,
                   drought_years: Sequence[int]) -> DataFrame:
    """``weekly_aggregation`` computed in two stages so keys are built per pair, not per line.

    Lines are first summed per raw (name, specification, week) - sums and
    counts, which merge exactly - and only those far fewer rows get the
    regular-expression product key before the final roll-up per
    (product_id, week_id).
    """
    dated = (lines.select("product_name", "specification", date_col, "quantity", "revenue", "selling_price")
             .transform(add_week_id, date_col=date_col)
             .transform(add_seasonality, date_col=date_col)
             .transform(add_covid_flag, date_col=date_col, start=covid_start, end=covid_end)
             .transform(add_drought_flag, date_col=date_col, drought_years=drought_years))
    per_pair = dated.groupBy("product_name", "specification", "week_id").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.sum("selling_price").alias("_price_sum"),
        F.count("selling_price").alias("_price_n"),
        F.max("covid_flag").alias("covid_flag"),
        F.sum("drought_flag").alias("_drought_sum"),
        F.sum("month_sin").alias("_sin_sum"),
        F.sum("month_cos").alias("_cos_sum"),
        F.count(F.lit(1)).alias("_n"),
    )
    n = F.sum("_n").cast("double")
    return create_product_id(per_pair).groupBy("product_id", "week_id").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.try_divide(F.sum("_price_sum"), F.sum("_price_n").cast("double")).alias("avg_price"),
        F.max("covid_flag").alias("covid_flag"),
        (F.sum("_drought_sum") / n).alias("drought_index"),
        (F.sum("_sin_sum") / n).alias("month_sin"),
        (F.sum("_cos_sum") / n).alias("month_cos"),
    )


def weekly_demand_panel(lines: DataFrame, date_col: str = "invoice_date",
                        covid_start: str = config.COVID_START, covid_end: str = config.COVID_END,
                        drought_years: Sequence[int] = config.MODEL_DROUGHT_YEARS,
                        partitions: int | None = None) -> DataFrame:
    """Invoice lines to the modelling panel: keys, controls, weekly roll-up, logs, lags.

    Lines shuffle once, after map-side partial sums, on (name, specification,
    week); the product-week roll-up and the lag window then work on rows that
    number products times weeks. The panel shuffles on product into
    ``partitions`` parts (default: four times the default parallelism) for the lag
    window. That fixed count is kept by adaptive execution, so the
    per-product model fits downstream run spread over the cluster instead of
    in the one task a byte-sized merge of this small table would give.
    """
    n_parts = partitions or 4 * lines.sparkSession.sparkContext.defaultParallelism
    panel = (_weekly_rollup(lines, date_col, covid_start, covid_end, drought_years)
             .transform(prepare_elasticity_features)
             .repartition(n_parts, "product_id")
             .transform(add_lagged_features)
             .transform(drop_na_lags))
    return panel.select(*PANEL_COLUMNS)


def store_elasticity_panel(sales: DataFrame) -> DataFrame:
    """Store-level sales to the modelling panel of each product in each store.

    The columns and controls are those of ``weekly_demand_panel``, with the
    store beside the product. Product codes are taken as they are.
    """
    keys = ("product_id", "store_id")
    dated = (sales.select(*keys, "date", "revenue", F.col("quantity_sold").alias("quantity"),
                          F.col("actual_price").alias("selling_price"))
             .transform(add_week_id, date_col="date").transform(add_seasonality, date_col="date")
             .transform(add_covid_flag, date_col="date").transform(add_drought_flag, date_col="date"))
    panel = (weekly_aggregation(dated, keys).transform(prepare_elasticity_features)
             .transform(add_lagged_features, keys=keys).transform(drop_na_lags))
    return panel.select("product_id", "store_id", *PANEL_COLUMNS[1:])


def get_feature_target(panel: DataFrame, features: Sequence[str] = config.FEATURES,
                       target: str = config.TARGET) -> DataFrame:
    """The design matrix columns in model order plus the target, keeping panel keys."""
    return panel.select("product_id", "week_id", *features, target)


def add_split_columns(panel: DataFrame, test_size: float = config.TEST_SIZE) -> DataFrame:
    """Per product: ``n_rows``, ``max_week_id``, ``split_week_id`` and ``is_train``.

    ``split = max(week_id) - floor(test_size * rows)``; weeks up to the split
    train, later weeks test. Gaps in weeks shrink the test set, as intended.
    """
    w = Window.partitionBy("product_id")
    n_rows = F.count(F.lit(1)).over(w)
    max_week = F.max("week_id").over(w)
    with_counts = panel.withColumns({"n_rows": n_rows, "max_week_id": max_week})
    split = F.col("max_week_id") - F.floor(F.lit(test_size) * F.col("n_rows")).cast("long")
    return with_counts.withColumn("split_week_id", split).withColumn(
        "is_train", F.col("week_id") <= F.col("split_week_id"))


def eligible_products(panel: DataFrame, min_rows: int = config.MIN_PANEL_ROWS) -> DataFrame:
    """Panel rows per product and whether there are enough (``>= min_rows``) to model."""
    counts = panel.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("eligible", F.col("n_rows") >= F.lit(min_rows))


def train_test_split(panel: DataFrame, test_size: float = config.TEST_SIZE,
                     min_rows: int = config.MIN_PANEL_ROWS) -> DataFrame:
    """Per eligible product: rows, last week, split week and train/test row counts.

    The window and the grouping share the product partitioning, so the panel
    shuffles once.
    """
    split = add_split_columns(panel.select("product_id", "week_id"), test_size)
    counted = (split.filter(F.col("n_rows") >= min_rows)
               .groupBy("product_id", "n_rows", "max_week_id", "split_week_id")
               .agg(F.count_if("is_train").alias("n_train")))
    return counted.withColumn("n_test", F.col("n_rows") - F.col("n_train")).select(
        "product_id", "n_rows", "max_week_id", "split_week_id", "n_train", "n_test")


def train_test_split_time(panel: DataFrame, test_size: float = config.TEST_SIZE) -> DataFrame:
    """The panel with each row marked ``is_train`` by its product's time split."""
    return add_split_columns(panel, test_size)


def last_n_weeks(df: DataFrame, n_weeks: int = config.BASELINE_WEEKS,
                 date_col: str = "invoice_date", week_end: str = config.WEEK_END_DAY) -> DataFrame:
    """Rows in the latest ``n_weeks`` observed weeks of the whole table (not per product).

    Week ids grow with week start dates, so the n greatest ids present are the
    n latest distinct week starts. The n-th of those is found by a scalar
    subquery over the distinct week starts (at most a few hundred values), and
    the lines are filtered by date, a plain range predicate on the scan.
    """
    starts = df.select(week_start(F.col(date_col), week_end).alias("ws")).distinct()
    threshold = starts.orderBy(F.col("ws").desc()).limit(n_weeks).agg(F.min("ws")).scalar()
    return df.filter(F.col(date_col) >= threshold)
