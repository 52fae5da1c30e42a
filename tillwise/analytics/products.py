"""Sales by product and category.

``tx`` is the cleaned transactions table, and ``products`` is the append-only product dimension.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.amounts import MONEY, ratio, revenue, sum_or_zero, total_revenue
from tillwise.functions.dates import day_of, date_range, in_period, month_of
from tillwise.operators.cleaning import (
    dedup_keep_first,
    dedup_keep_last,
    drop_null_keys,
)
from tillwise.operators.dimensions import (
    DELIVERY_ORDER,
    get_current_rows,
    distinct_dates,
)
from tillwise.operators.joins import join_lookup
from tillwise.operators.ranking import first_rows
from tillwise.operators.timeline import as_of_join
from tillwise.storage import materialize

REPORT_YEAR = 2024


def filter_by_year(
    df: DataFrame, col: str = "transaction_date", year: int = REPORT_YEAR
) -> DataFrame:
    """Filter rows to one calendar year. Rows with a null date are dropped."""
    return df.filter(in_period(col, date(year, 1, 1), date(year + 1, 1, 1)))


def line_revenue(tx: DataFrame) -> DataFrame:
    """Add ``line_revenue``, which is null if the quantity or the price is null."""
    return tx.withColumn("line_revenue", revenue())


def join_products(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join each row to every version of its product, dropping null and unmatched ids.

    The join fans out: a product with three versions triples its rows. Aggregate by product
    first, or use ``with_current_product`` to count each row once.
    """
    return tx.join(products.drop(*DELIVERY_ORDER), "product_id")


def with_current_product(
    tx: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` from each product's current row, dropping null and unmatched ids."""
    product_attrs = products.select("product_id", *columns, *DELIVERY_ORDER)
    return join_lookup(
        tx,
        get_current_rows(product_attrs, "product_id").drop(*DELIVERY_ORDER),
        "product_id",
    )


def product_sales(tx: DataFrame, weighted: bool = False) -> DataFrame:
    """Aggregate units sold and revenue per product, replacing null sums with 0.

    The legacy report sums the unit price of each line item as revenue. ``weighted=True``
    multiplies it by the quantity, as every other report does.
    """
    return (
        drop_null_keys(tx, ["product_id"])
        .groupBy("product_id")
        .agg(
            sum_or_zero("quantity").alias("total_quantity_sold"),
            sum_or_zero(revenue() if weighted else "price")
            .cast(MONEY)
            .alias("total_revenue"),
        )
    )


def product_sales_reconciled(tx: DataFrame) -> DataFrame:
    """Compute weighted product sales, their gap to unweighted revenue, and average unit price."""
    weighted_revenue = sum_or_zero(revenue())
    priced_units = F.expr("sum(quantity) FILTER (WHERE price IS NOT NULL)")
    return (
        drop_null_keys(tx, ["product_id"])
        .groupBy("product_id")
        .agg(
            sum_or_zero("quantity").alias("total_quantity_sold"),
            weighted_revenue.alias("total_revenue"),
            (weighted_revenue - sum_or_zero("price")).alias("revenue_gap"),
            ratio(weighted_revenue, priced_units).alias("average_unit_price"),
        )
    )


def category_revenue(
    tx: DataFrame, products: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute two revenue metrics per category for one year.

    ``total_revenue`` counts a sale once per version of its product, as a plain join would.
    ``current_revenue`` counts it once, under the current category. Both sides are aggregated
    before the join, and revenue is weighted by version count to avoid a row-level fan-out.
    """
    sales = (
        filter_by_year(tx, year=year)
        .groupBy("product_id")
        .agg(F.sum(revenue()).alias("sold"))
    )
    version_counts = products.groupBy("product_id", "category").agg(
        F.count("*").alias("copies")
    )
    current_products = get_current_rows(
        products.select("product_id", "category", *DELIVERY_ORDER), "product_id"
    )
    weights = version_counts.unionByName(current_products, allowMissingColumns=True)
    return (
        join_products(sales, weights)
        .groupBy("category")
        .agg(
            F.expr("sum(sold * copies) AS total_revenue"),
            F.expr("sum(sold) FILTER (WHERE copies IS NULL) AS current_revenue"),
        )
    )


def top_category(
    tx: DataFrame, products: DataFrame, year: int = REPORT_YEAR, k: int = 1
) -> DataFrame:
    """Return the top ``k`` categories by ``total_revenue``, breaking ties by name."""
    totals = category_revenue(tx, products, year).select("category", "total_revenue")
    return first_rows(
        totals, [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category")], k
    )


def revenue_lines(
    tx: DataFrame, products: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return a year's line items with their current product attributes and revenue."""
    line_items = with_current_product(
        filter_by_year(tx, year=year), products, "product_name", "category"
    )
    return line_revenue(line_items).select(
        "customer_id",
        "product_id",
        "transaction_date",
        "product_name",
        "category",
        "quantity",
        "price",
        "line_revenue",
    )


def top_products_per_category(
    tx: DataFrame, products: DataFrame, year: int = REPORT_YEAR, n: int = 5
) -> DataFrame:
    """Return a year's top ``n`` products by revenue per current category, with revenue share."""
    sales = (
        filter_by_year(tx, year=year)
        .groupBy("product_id")
        .agg(total_revenue())
        .dropna()
    )
    enriched_sales = materialize(
        join_products(sales, get_current_rows(products, "product_id"))
    )
    # Spark applies a limit on row_number in every task before it shuffles by category.
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("total_revenue"), "product_id"
    )
    top_products = enriched_sales.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(f"position <= {n}")
    category_totals = enriched_sales.groupBy(F.col("category").alias("whole")).agg(
        F.sum("total_revenue").alias("whole_revenue")
    )
    return top_products.join(category_totals, F.expr("category <=> whole")).select(
        "category",
        F.col("position").cast("long"),
        "product_id",
        "product_name",
        "total_revenue",
        ratio(F.col("total_revenue"), F.col("whole_revenue")).alias("revenue_share"),
    )


def point_in_time_category_revenue(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by each product's category at the time of sale.

    Sales that predate a product's first version are attributed to its first category.
    """
    versions = products.select("product_id", "category", *DELIVERY_ORDER)
    change_summary = versions.groupBy("product_id").agg(
        F.expr("min(struct(category)) != max(struct(category)) AS was_moved"),
        F.max("arrived_at").alias("settled_at"),
    )
    # The sale time only matters while a product can still change category. Capping or nulling it
    # otherwise lets most sales be pre-aggregated per product and month before the as-of join.
    join_timestamp = F.expr("if(was_moved, least(transaction_date, settled_at), NULL)")
    sales = (
        join_lookup(
            drop_null_keys(tx, ["transaction_date"]), change_summary, "product_id"
        )
        .groupBy(
            "product_id", month_of().alias("sale_month"), join_timestamp.alias("moment")
        )
        .agg(F.count("*").alias("line_count"), total_revenue())
    )
    first_versions = dedup_keep_first(versions, ["product_id"], DELIVERY_ORDER)
    deduped_versions = dedup_keep_last(
        versions, ["product_id", "arrived_at"], ["file_id"]
    )
    category_history = deduped_versions.selectExpr(
        "product_id", "arrived_at AS moment", "category"
    ).union(first_versions.selectExpr("product_id", "NULL", "category"))
    max_revenue = F.max("total_revenue").over(Window.partitionBy("sale_month"))
    return (
        as_of_join(sales, category_history, "product_id", "moment")
        .groupBy("sale_month", "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .withColumn(
            "is_best", F.coalesce(F.col("total_revenue") == max_revenue, F.lit(False))
        )
    )


def daily_category_revenue(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate daily ``revenue`` per current category, omitting days without sales.

    Sales are pre-aggregated to one row per product and day, so best sellers don't skew the join.
    """
    revenue_sum = F.sum("revenue").alias("revenue")
    line_items = tx.select(
        "product_id", day_of().alias("sale_date"), revenue().alias("revenue")
    )
    current_products = get_current_rows(
        products.select("product_id", "category", *DELIVERY_ORDER), "product_id"
    )
    daily_sales = join_products(
        line_items.groupBy("product_id", "sale_date").agg(revenue_sum), current_products
    )
    return daily_sales.groupBy("category", "sale_date").agg(revenue_sum)


def daily_revenue_trend(
    tx: DataFrame, products: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return revenue per current category for each day of a year, with 7-day and running totals."""
    daily_revenue = daily_category_revenue(filter_by_year(tx, year=year), products)
    # A category has at most 366 days, which bounds both the map and the windows.
    revenue_by_date = F.map_from_entries(
        F.collect_list(F.struct("sale_date", "revenue"))
    )
    date_spine = F.explode(date_range(date(year, 1, 1), date(year, 12, 31)))
    category_window = Window.partitionBy("category").orderBy("sale_date")
    return (
        daily_revenue.groupBy("category")
        .agg(revenue_by_date.alias("by_day"))
        .withColumn("sale_date", date_spine)
        .selectExpr(
            "category", "sale_date", "coalesce(by_day[sale_date], 0) AS revenue"
        )
        .withColumns(
            {
                "revenue_7_days": F.sum("revenue").over(
                    category_window.rowsBetween(-6, 0)
                ),
                "revenue_to_date": F.sum("revenue").over(category_window),
            }
        )
    )


def revenue_rollup(tx: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Roll up line count, distinct customers and revenue by year, month and category.

    Only sales that match both the product and date dimensions are included, each counted once.
    """
    dated_sales = join_lookup(
        tx.withColumn("date", day_of()), distinct_dates(dates, "date"), "date"
    )
    customer_sales = (
        with_current_product(dated_sales, products, "category")
        .withColumns(
            {"year": F.year("date").cast("long"), "month": F.month("date").cast("long")}
        )
        .groupBy("year", "month", "category", "customer_id")
        .agg(F.count("*").alias("line_count"), total_revenue())
    )
    # Distinct counts are not additive, but first-occurrence counts are. Each window partition has
    # one row per month and category, and all subtotals come from the small finest-grain aggregate.
    customer_window = Window.partitionBy("customer_id").orderBy("year", "month")
    previous_period = F.lag(F.struct("year", "month")).over(customer_window)
    first_seen_filters = {
        "category": "true",
        "month": "previous IS DISTINCT FROM struct(year, month)",
        "year": "previous.year IS DISTINCT FROM year",
        "all": "previous IS NULL",
    }
    customer_counts = [
        F.expr(f"count(customer_id) FILTER (WHERE {condition}) AS in_{level}")
        for level, condition in first_seen_filters.items()
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("line_count", "total_revenue")]
    group_cols = ("year", "month", "category")
    level_index = F.bit_count(F.grouping_id())
    return (
        customer_sales.withColumn("previous", previous_period)
        .groupBy(*group_cols)
        .agg(*customer_counts, *sum_exprs)
        .rollup(*group_cols)
        .agg(
            F.get(F.lit(list(first_seen_filters)), level_index).alias("level"),
            F.get(
                F.array(*(F.sum(f"in_{level}") for level in first_seen_filters)),
                level_index,
            ).alias("customer_count"),
            *sum_exprs,
        )
        .select("level", *group_cols, "line_count", "customer_count", "total_revenue")
    )
