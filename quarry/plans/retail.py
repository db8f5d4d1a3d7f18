"""Retail analytics over the TPC-DS star: store and web channels.

Each report takes the tables it reads and its parameters (the benchmark's
values by default) and returns a DataFrame. Common design points:

* Calendar windows are applied twice: once through the join to
  ``date_dim`` (which defines the answer) and once as an equivalent range
  on the fact's Julian day key, which Catalyst pushes into the Parquet scan
  so row groups outside the window are never read.
* Dimensions (``date_dim``, ``store``, ``item``) have fixed or scale-only
  size; the planner broadcasts them by their measured size, and adaptive
  execution re-plans joins from runtime sizes.
* "Compare with peers" reports aggregate first and join the small per-peer
  aggregate back, instead of windowing over all rows of a hot peer.
* Windows always run after aggregation, over rows bounded by a dimension
  (items of a class, months of a brand-store), never over raw fact rows.
* Top-k-per-group filters on ``rank`` let Spark cut each group to k rows
  map-side (``WindowGroupLimit``) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import (
    date, day_key_between, month_seq_first_day, month_seq_last_day,
)
from quarry.sources.delimited import web_returns
from quarry.sources.tables import Tables

# ---------------------------------------------------------------------------
# shared pieces


def _days(date_dim: DataFrame, *conds) -> DataFrame:
    out = date_dim
    for c in conds:
        out = out.filter(c)
    return out


def _month_range(date_dim: DataFrame, lo: int, hi: int) -> DataFrame:
    return date_dim.filter(F.col("d_month_seq").between(lo, hi))


def _seq_key_range(col: str, lo: int, hi: int):
    return day_key_between(F.col(col), month_seq_first_day(lo), month_seq_last_day(hi))


def _year_key_range(col: str, year: int, first_month: int = 1, last_month: int = 12):
    lo = (year - 1900) * 12 + first_month - 1
    hi = (year - 1900) * 12 + last_month - 1
    return _seq_key_range(col, lo, hi)


def _lochierarchy(*cols: str):
    total = F.grouping(cols[0])
    for c in cols[1:]:
        total = total + F.grouping(c)
    return total.cast("int")


# ---------------------------------------------------------------------------
# filtered star aggregates


def brand_sales_for_maker(store_sales: DataFrame, item: DataFrame, date_dim: DataFrame,
                          manufact_id: int = 128, month: int = 11, limit: int = 100) -> DataFrame:
    """q3: one maker's store sales per brand and year in a given month."""
    days = _days(date_dim, F.col("d_moy") == month).select("d_date_sk", "d_year")
    items = item.filter(F.col("i_manufact_id") == manufact_id).select("i_item_sk", "i_brand_id", "i_brand")
    return (
        store_sales.select("ss_sold_date_sk", "ss_item_sk", "ss_ext_sales_price")
        .join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("ss_item_sk") == F.col("i_item_sk"))
        .groupBy("d_year", F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand"))
        .agg(F.sum("ss_ext_sales_price").alias("sum_agg"))
        .orderBy("d_year", F.desc("sum_agg"), "brand_id", "brand")
        .limit(limit)
    )


def _manager_month_sales(store_sales, item, date_dim, manager_id, year, month):
    days = _days(date_dim, F.col("d_moy") == month, F.col("d_year") == year).select("d_date_sk", "d_year")
    items = item.filter(F.col("i_manager_id") == manager_id)
    facts = store_sales.filter(_year_key_range("ss_sold_date_sk", year, month, month))
    return (facts.join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
            .join(items, F.col("ss_item_sk") == F.col("i_item_sk")))


def category_sales_for_manager(store_sales: DataFrame, item: DataFrame, date_dim: DataFrame,
                               manager_id: int = 1, year: int = 2000, month: int = 11,
                               limit: int = 100) -> DataFrame:
    """q42: one manager's store sales per item category in one month."""
    return (
        _manager_month_sales(store_sales, item, date_dim, manager_id, year, month)
        .groupBy("d_year", "i_category_id", "i_category")
        .agg(F.sum("ss_ext_sales_price").alias("total_sales"))
        .orderBy(F.desc("total_sales"), "d_year", "i_category_id", "i_category")
        .limit(limit)
    )


def brand_sales_for_manager_by_year(store_sales: DataFrame, item: DataFrame, date_dim: DataFrame,
                                    manager_id: int = 1, year: int = 2000, month: int = 11,
                                    limit: int = 100) -> DataFrame:
    """q52: one manager's store sales per brand in one month, with the year."""
    return (
        _manager_month_sales(store_sales, item, date_dim, manager_id, year, month)
        .groupBy("d_year", F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand"))
        .agg(F.sum("ss_ext_sales_price").alias("ext_price"))
        .orderBy("d_year", F.desc("ext_price"), "brand_id", "brand")
        .limit(limit)
    )


def brand_sales_for_manager(store_sales: DataFrame, item: DataFrame, date_dim: DataFrame,
                            manager_id: int = 28, year: int = 1999, month: int = 11,
                            limit: int = 100) -> DataFrame:
    """q55: one manager's store sales per brand in one month."""
    return (
        _manager_month_sales(store_sales, item, date_dim, manager_id, year, month)
        .groupBy(F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand"))
        .agg(F.sum("ss_ext_sales_price").alias("ext_price"))
        .orderBy(F.desc("ext_price"), "brand_id", "brand")
        .limit(limit)
    )


WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def weekday_store_sales(store_sales: DataFrame, store: DataFrame, date_dim: DataFrame,
                        gmt_offset: float = -5, year: int = 2000, limit: int = 100) -> DataFrame:
    """q43: store sales of a year pivoted by weekday, in one pass."""
    days = _days(date_dim, F.col("d_year") == year).select("d_date_sk", "d_day_name")
    stores = store.filter(F.col("s_gmt_offset") == gmt_offset).select("s_store_sk", "s_store_name", "s_store_id")
    sums = [F.sum(F.when(F.col("d_day_name") == day, F.col("ss_sales_price"))).alias(f"{day[:3].lower()}_sales")
            for day in WEEKDAYS]
    return (
        store_sales.filter(_year_key_range("ss_sold_date_sk", year))
        .join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
        .groupBy("s_store_name", "s_store_id").agg(*sums)
        .orderBy("s_store_name", "s_store_id")
        .limit(limit)
    )


def evening_half_hour_count(store_sales: DataFrame, store: DataFrame, store_name: str = "ese",
                            first_second: int = 73800, last_second: int = 75599) -> DataFrame:
    """q96: store sales lines in one half-hour at stores with a given name."""
    stores = store.filter(F.col("s_store_name") == store_name).select("s_store_sk")
    return (
        store_sales.filter(F.col("ss_sold_time_sk").between(first_second, last_second))
        .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"), "left_semi")
        .agg(F.count(F.lit(1)).alias("count"))
    )


HALF_HOURS = [
    ("h8_30_to_9", 8 * 3600 + 1800), ("h9_to_9_30", 9 * 3600), ("h9_30_to_10", 9 * 3600 + 1800),
    ("h10_to_10_30", 10 * 3600), ("h10_30_to_11", 10 * 3600 + 1800), ("h11_to_11_30", 11 * 3600),
    ("h11_30_to_12", 11 * 3600 + 1800), ("h12_to_12_30", 12 * 3600),
]


def morning_half_hour_counts(store_sales: DataFrame, store: DataFrame,
                             store_name: str = "ese") -> DataFrame:
    """q88: line counts in eight half-hours, one scan with conditional counts
    instead of eight scans joined together."""
    stores = store.filter(F.col("s_store_name") == store_name).select("s_store_sk")
    first, last = HALF_HOURS[0][1], HALF_HOURS[-1][1] + 1800
    t = F.col("ss_sold_time_sk")
    return (
        store_sales.filter((t >= first) & (t < last))
        .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"), "left_semi")
        .agg(*[F.count_if((t >= start) & (t < start + 1800)).alias(name) for name, start in HALF_HOURS])
    )


def quantity_band_stats(store_sales: DataFrame,
                        thresholds: tuple[int, ...] = (74129, 122840, 56580, 10097, 165306)) -> DataFrame:
    """q9: per quantity band, mean discount or mean net paid chosen by the
    band's row count; all fifteen aggregates come from one scan."""
    q = F.col("ss_quantity")
    aggs, picks = [], []
    for k, threshold in enumerate(thresholds, start=1):
        band = q.between(20 * (k - 1) + 1, 20 * k)
        aggs += [F.count_if(band).alias(f"c{k}"),
                 F.avg(F.when(band, F.col("ss_ext_discount_amt"))).alias(f"d{k}"),
                 F.avg(F.when(band, F.col("ss_net_paid"))).alias(f"p{k}")]
        picks.append(F.when(F.col(f"c{k}") > threshold, F.col(f"d{k}")).otherwise(F.col(f"p{k}"))
                     .alias(f"bucket{k}"))
    return store_sales.agg(*aggs).select(*picks)


def store_sales_load_report(store_sales: DataFrame) -> DataFrame:
    """ss_max: row counts, distinct sale days and largest keys."""
    keys = ["ss_sold_date_sk", "ss_sold_time_sk", "ss_item_sk", "ss_customer_sk",
            "ss_addr_sk", "ss_store_sk", "ss_promo_sk"]
    return store_sales.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("ss_sold_date_sk").alias("not_null_total"),
        F.count_distinct("ss_sold_date_sk").alias("unique_days"),
        *[F.max(k).alias(f"max_{k}") for k in keys],
    )


# ---------------------------------------------------------------------------
# compare with peers


def high_return_customers(store_returns: DataFrame, store: DataFrame, date_dim: DataFrame,
                          year: int = 2000, state: str = "TN", factor: float = 1.2,
                          limit: int = 100) -> DataFrame:
    """q1: customers whose yearly store returns exceed ``factor`` times their
    store's mean. The store mean is a per-store aggregate joined back."""
    days = _days(date_dim, F.col("d_year") == year).select("d_date_sk")
    ctr = (
        store_returns.filter(_year_key_range("sr_returned_date_sk", year))
        .join(days, F.col("sr_returned_date_sk") == F.col("d_date_sk"), "left_semi")
        .groupBy(F.col("sr_customer_sk").alias("ctr_customer_sk"), F.col("sr_store_sk").alias("ctr_store_sk"))
        .agg(F.sum("sr_return_amt").alias("ctr_total_return"))
    )
    store_mean = ctr.groupBy(F.col("ctr_store_sk").alias("m_store_sk")).agg(
        F.avg("ctr_total_return").alias("store_mean"))
    stores = store.filter(F.col("s_state") == state).select("s_store_sk")
    return (
        ctr.filter(F.col("ctr_customer_sk").isNotNull())
        .join(stores, F.col("ctr_store_sk") == F.col("s_store_sk"), "left_semi")
        .join(store_mean, F.col("ctr_store_sk") == F.col("m_store_sk"))
        .filter(F.col("ctr_total_return") > F.col("store_mean") * F.lit(factor))
        .select("ctr_customer_sk", "ctr_store_sk", "ctr_total_return")
        .orderBy("ctr_customer_sk", "ctr_store_sk")
        .limit(limit)
    )


def low_revenue_items(store_sales: DataFrame, store: DataFrame, item: DataFrame, date_dim: DataFrame,
                      month_lo: int = 1176, month_hi: int = 1187, share: float = 0.1,
                      limit: int = 100) -> DataFrame:
    """q65: items whose revenue at a store is at most ``share`` of that
    store's mean item revenue."""
    days = _month_range(date_dim, month_lo, month_hi).select("d_date_sk")
    revenue = (
        store_sales.filter(_seq_key_range("ss_sold_date_sk", month_lo, month_hi)
                           & F.col("ss_store_sk").isNotNull())
        .join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"), "left_semi")
        .groupBy("ss_store_sk", "ss_item_sk").agg(F.sum("ss_sales_price").alias("revenue"))
    )
    ave = revenue.groupBy(F.col("ss_store_sk").alias("a_store_sk")).agg(F.avg("revenue").alias("ave"))
    return (
        revenue.join(ave, F.col("ss_store_sk") == F.col("a_store_sk"))
        .filter(F.col("revenue") <= F.lit(share) * F.col("ave"))
        .join(store, F.col("ss_store_sk") == F.col("s_store_sk"))
        .join(item, F.col("ss_item_sk") == F.col("i_item_sk"))
        .select("ss_store_sk", "ss_item_sk", "s_store_name", "i_item_desc", "revenue",
                "i_current_price", "i_wholesale_cost", "i_brand")
        .orderBy("s_store_name", "i_item_desc", "ss_store_sk", "ss_item_sk")
        .limit(limit)
    )


def best_and_worst_items(store_sales: DataFrame, item: DataFrame, store_sk: int = 4,
                         factor: float = 0.9, top: int = 10, limit: int = 100) -> DataFrame:
    """q44: items of one store ranked both ways by mean profit, paired by rank.

    Ranks are taken over per-item aggregates (bounded by the item
    dimension), after the store filter."""
    sales = store_sales.filter(F.col("ss_store_sk") == store_sk)
    base = sales.filter(F.col("ss_addr_sk").isNull()).select(F.avg("ss_net_profit")).scalar()
    per_item = (sales.groupBy("ss_item_sk").agg(F.avg("ss_net_profit").alias("rank_col"))
                .filter(F.col("rank_col") > F.lit(factor) * base))
    asc = (per_item.withColumn("rnk", F.rank().over(Window.orderBy(F.asc("rank_col"))))
           .filter(F.col("rnk") <= top).select(F.col("ss_item_sk").alias("asc_item"), "rnk"))
    desc = (per_item.withColumn("rnk", F.rank().over(Window.orderBy(F.desc("rank_col"))))
            .filter(F.col("rnk") <= top).select(F.col("ss_item_sk").alias("desc_item"), F.col("rnk").alias("d_rnk")))
    names = item.select("i_item_sk", "i_product_name")
    return (
        asc.join(desc, F.col("rnk") == F.col("d_rnk"))
        .join(names.withColumnRenamed("i_item_sk", "a_sk").withColumnRenamed("i_product_name", "best_performing"),
              F.col("asc_item") == F.col("a_sk"))
        .join(names.withColumnRenamed("i_item_sk", "d_sk").withColumnRenamed("i_product_name", "worst_performing"),
              F.col("desc_item") == F.col("d_sk"))
        .select(F.col("rnk").cast("int").alias("rnk"), "best_performing", "worst_performing")
        .orderBy("rnk", "best_performing", "worst_performing")
        .limit(limit)
    )


# ---------------------------------------------------------------------------
# share of class


def _class_share(sales: DataFrame, price_col: str, item: DataFrame, date_dim: DataFrame,
                 categories, first: str, last: str, key_col: str, date_col: str) -> DataFrame:
    days = date_dim.filter(F.col("d_date").between(date(first), date(last))).select("d_date_sk")
    items = item.filter(F.col("i_category").isin(*categories))
    grouped = (
        sales.filter(day_key_between(F.col(date_col), first, last))
        .join(days, F.col(date_col) == F.col("d_date_sk"), "left_semi")
        .join(items, F.col(key_col) == F.col("i_item_sk"))
        .groupBy("i_item_id", "i_item_desc", "i_category", "i_class", "i_current_price")
        .agg(F.sum(price_col).alias("itemrevenue"))
    )
    class_total = F.sum("itemrevenue").over(Window.partitionBy("i_class"))
    return grouped.withColumn(
        "revenueratio",
        F.try_divide(F.col("itemrevenue").cast("double") * F.lit(100.0), class_total.cast("double")))


def web_class_share(web_sales: DataFrame, item: DataFrame, date_dim: DataFrame,
                    categories=("Sports", "Books", "Home"), first: str = "1999-02-22",
                    last: str = "1999-03-24", limit: int = 100) -> DataFrame:
    """q12: web item revenue and its percent of the class's revenue."""
    return (_class_share(web_sales, "ws_ext_sales_price", item, date_dim, categories, first, last,
                         "ws_item_sk", "ws_sold_date_sk")
            .orderBy("i_category", "i_class", "i_item_id", "i_item_desc", "revenueratio")
            .limit(limit))


def store_class_share(store_sales: DataFrame, item: DataFrame, date_dim: DataFrame,
                      categories=("Sports", "Books", "Home"), first: str = "1999-02-22",
                      last: str = "1999-03-24") -> DataFrame:
    """q98: store item revenue and its percent of the class's revenue."""
    return (_class_share(store_sales, "ss_ext_sales_price", item, date_dim, categories, first, last,
                         "ss_item_sk", "ss_sold_date_sk")
            .orderBy("i_category", "i_class", "i_item_id", "i_item_desc", "revenueratio"))


# ---------------------------------------------------------------------------
# deviation from the mean


def brand_store_monthly_outliers(store_sales: DataFrame, item: DataFrame, store: DataFrame,
                                 date_dim: DataFrame, year: int = 1999, limit: int = 100) -> DataFrame:
    """q47: brand-store months over 10% from the year's monthly mean, with
    the previous and next month's sales."""
    names = ["i_category", "i_brand", "s_store_name", "s_company_name"]
    days = date_dim.filter((F.col("d_year") == year)
                           | ((F.col("d_year") == year - 1) & (F.col("d_moy") == 12))
                           | ((F.col("d_year") == year + 1) & (F.col("d_moy") == 1)))
    monthly = (
        store_sales.filter(day_key_between(F.col("ss_sold_date_sk"), f"{year - 1}-12-01", f"{year + 1}-01-31"))
        .join(days.select("d_date_sk", "d_year", "d_moy"), F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(item.select("i_item_sk", "i_category", "i_brand"), F.col("ss_item_sk") == F.col("i_item_sk"))
        .join(store.select("s_store_sk", "s_store_name", "s_company_name"), F.col("ss_store_sk") == F.col("s_store_sk"))
        .groupBy(*names, "d_year", "d_moy").agg(F.sum("ss_sales_price").alias("sum_sales"))
    )
    by_year = Window.partitionBy(*names, "d_year")
    by_time = Window.partitionBy(*names).orderBy("d_year", "d_moy")
    return (
        monthly
        .withColumn("avg_monthly_sales", F.avg("sum_sales").over(by_year))
        .withColumn("psum", F.lag("sum_sales").over(by_time))
        .withColumn("nsum", F.lead("sum_sales").over(by_time))
        .withColumn("has_prev", F.lag(F.lit(1)).over(by_time).isNotNull())
        .withColumn("has_next", F.lead(F.lit(1)).over(by_time).isNotNull())
        .filter((F.col("d_year") == year) & F.col("has_prev") & F.col("has_next")
                & (F.col("avg_monthly_sales") > 0)
                & (F.abs(F.col("sum_sales") - F.col("avg_monthly_sales")) / F.col("avg_monthly_sales") > 0.1))
        .select(*names, "d_year", "d_moy", "avg_monthly_sales", "sum_sales", "psum", "nsum")
        .orderBy(F.col("sum_sales") - F.col("avg_monthly_sales"), "s_store_name",
                 "i_category", "i_brand", "s_company_name", "d_year", "d_moy")
        .limit(limit)
    )


Q89_GROUPS = [
    (("Books", "Electronics", "Sports"), ("computers", "stereo", "football")),
    (("Men", "Jewelry", "Women"), ("shirts", "birdal", "dresses")),
]


def class_store_monthly_outliers(store_sales: DataFrame, item: DataFrame, store: DataFrame,
                                 date_dim: DataFrame, year: int = 1999, groups=None,
                                 limit: int = 100) -> DataFrame:
    """q89: class-store months over 10% from the brand-store monthly mean."""
    groups = groups or Q89_GROUPS
    cond = None
    for cats, classes in groups:
        c = F.col("i_category").isin(*cats) & F.col("i_class").isin(*classes)
        cond = c if cond is None else (cond | c)
    days = _days(date_dim, F.col("d_year") == year).select("d_date_sk", "d_moy")
    monthly = (
        store_sales.filter(_year_key_range("ss_sold_date_sk", year))
        .join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(item.filter(cond).select("i_item_sk", "i_category", "i_class", "i_brand"),
              F.col("ss_item_sk") == F.col("i_item_sk"))
        .join(store.select("s_store_sk", "s_store_name", "s_company_name"), F.col("ss_store_sk") == F.col("s_store_sk"))
        .groupBy("i_category", "i_class", "i_brand", "s_store_name", "s_company_name", "d_moy")
        .agg(F.sum("ss_sales_price").alias("sum_sales"))
    )
    peer = Window.partitionBy("i_category", "i_brand", "s_store_name", "s_company_name")
    return (
        monthly.withColumn("avg_monthly_sales", F.avg("sum_sales").over(peer))
        .filter((F.col("avg_monthly_sales") != 0)
                & (F.abs(F.col("sum_sales") - F.col("avg_monthly_sales")) / F.col("avg_monthly_sales") > 0.1))
        .orderBy(F.col("sum_sales") - F.col("avg_monthly_sales"), "s_store_name",
                 "i_category", "i_class", "i_brand", "s_company_name", "d_moy")
        .limit(limit)
    )


# ---------------------------------------------------------------------------
# rollups, with or without rank


def category_margin_rank(store_sales: DataFrame, item: DataFrame, store: DataFrame,
                         date_dim: DataFrame, year: int = 2001, state: str = "TN",
                         limit: int = 100) -> DataFrame:
    """q36: gross margin rolled up over category and class, ranked among
    siblings at each level."""
    days = _days(date_dim, F.col("d_year") == year).select("d_date_sk")
    stores = store.filter(F.col("s_state") == state).select("s_store_sk")
    rolled = (
        store_sales.filter(_year_key_range("ss_sold_date_sk", year))
        .join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"), "left_semi")
        .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"), "left_semi")
        .join(item.select("i_item_sk", "i_category", "i_class"), F.col("ss_item_sk") == F.col("i_item_sk"))
        .rollup("i_category", "i_class")
        .agg(F.try_divide(F.sum("ss_net_profit"), F.sum("ss_ext_sales_price")).cast("double").alias("gross_margin"),
             _lochierarchy("i_category", "i_class").alias("lochierarchy"),
             F.grouping("i_class").alias("g_class"))
    )
    parent = F.when(F.col("g_class") == 0, F.col("i_category"))
    ranked = rolled.withColumn(
        "rank_within_parent",
        F.rank().over(Window.partitionBy("lochierarchy", parent).orderBy(F.asc("gross_margin"))).cast("int"))
    return (
        ranked.orderBy(F.desc("lochierarchy"), F.when(F.col("lochierarchy") == 0, F.col("i_category")),
                       "rank_within_parent", "i_category", "i_class")
        .select("gross_margin", "i_category", "i_class", "lochierarchy", "rank_within_parent")
        .limit(limit)
    )


def state_profit_rank(store_sales: DataFrame, store: DataFrame, date_dim: DataFrame,
                      month_lo: int = 1200, month_hi: int = 1211, top_states: int = 5,
                      limit: int = 100) -> DataFrame:
    """q70: store profit rolled up over state and county, ranked within each
    parent level. States are limited to those in the top ``top_states`` by
    profit within their own state, which keeps every state with sales."""
    days = _month_range(date_dim, month_lo, month_hi).select("d_date_sk")
    sales = (store_sales.filter(_seq_key_range("ss_sold_date_sk", month_lo, month_hi))
             .join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"), "left_semi")
             .join(store.select("s_store_sk", "s_state", "s_county"), F.col("ss_store_sk") == F.col("s_store_sk")))
    states = (sales.groupBy("s_state").agg(F.sum("ss_net_profit").alias("p"))
              .withColumn("ranking", F.rank().over(Window.partitionBy("s_state").orderBy(F.desc("p"))))
              .filter(F.col("ranking") <= top_states).select(F.col("s_state").alias("top_state")))
    rolled = (
        sales.join(states, F.col("s_state") == F.col("top_state"), "left_semi")
        .rollup("s_state", "s_county")
        .agg(F.sum("ss_net_profit").alias("total_sum"),
             _lochierarchy("s_state", "s_county").alias("lochierarchy"),
             F.grouping("s_county").alias("g_county"))
    )
    parent = F.when(F.col("g_county") == 0, F.col("s_state"))
    ranked = rolled.withColumn(
        "rank_within_parent",
        F.rank().over(Window.partitionBy("lochierarchy", parent).orderBy(F.desc("total_sum"))).cast("int"))
    return (
        ranked.orderBy(F.desc("lochierarchy"), F.when(F.col("lochierarchy") == 0, F.col("s_state")),
                       "rank_within_parent", "s_state", "s_county")
        .select("total_sum", "s_state", "s_county", "lochierarchy", "rank_within_parent")
        .limit(limit)
    )


Q67_LEVELS = ["i_category", "i_class", "i_brand", "i_product_name", "d_year", "d_qoy", "d_moy", "s_store_id"]


def top_sales_per_category(store_sales: DataFrame, item: DataFrame, store: DataFrame,
                           date_dim: DataFrame, month_lo: int = 1200, month_hi: int = 1211,
                           top: int = 100, limit: int = 100) -> DataFrame:
    """q67: top sales per category over an eight-level rollup.

    The ``rank <= top`` filter lets Spark keep only the top rows of each
    category in every task before the shuffle, so a large category never
    sends all its rollup rows to one task."""
    days = _month_range(date_dim, month_lo, month_hi).select("d_date_sk", "d_year", "d_qoy", "d_moy")
    rolled = (
        store_sales.filter(_seq_key_range("ss_sold_date_sk", month_lo, month_hi))
        .join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(store.select("s_store_sk", "s_store_id"), F.col("ss_store_sk") == F.col("s_store_sk"))
        .join(item.select("i_item_sk", "i_category", "i_class", "i_brand", "i_product_name"),
              F.col("ss_item_sk") == F.col("i_item_sk"))
        .rollup(*Q67_LEVELS)
        .agg(F.sum(F.coalesce(F.col("ss_sales_price") * F.col("ss_quantity"), F.lit(0))).alias("sumsales"))
    )
    ranked = (rolled.withColumn("rk", F.rank().over(
        Window.partitionBy("i_category").orderBy(F.desc("sumsales"))).cast("int"))
        .filter(F.col("rk") <= top))
    return ranked.orderBy(*Q67_LEVELS, "sumsales", "rk").limit(limit)


def _store_rows(sales, returns, store):
    s = sales.select(F.col("ss_store_sk").alias("k"), F.col("ss_ext_sales_price").alias("sales_price"),
                     F.col("ss_net_profit").alias("profit"),
                     F.lit(0).cast("decimal(7,2)").alias("return_amt"),
                     F.lit(0).cast("decimal(7,2)").alias("net_loss"))
    r = returns.select(F.col("sr_store_sk").alias("k"), F.lit(0).cast("decimal(7,2)").alias("sales_price"),
                       F.lit(0).cast("decimal(7,2)").alias("profit"),
                       F.col("sr_return_amt").alias("return_amt"), F.col("sr_net_loss").alias("net_loss"))
    return (s.unionByName(r).join(store.select("s_store_sk", "s_store_id"), F.col("k") == F.col("s_store_sk"))
            .select(F.lit("store channel").alias("channel"), F.col("s_store_id").alias("id"),
                    "sales_price", "profit", "return_amt", "net_loss"))


def channel_profit_rollup(store_sales: DataFrame, store_returns: DataFrame, store: DataFrame,
                          web_sales: DataFrame, web_return_rows: DataFrame, date_dim: DataFrame,
                          first: str = "2000-08-23", last: str = "2000-09-06",
                          limit: int = 100) -> DataFrame:
    """q5: sales, returns and profit per channel and outlet over two weeks,
    rolled up to channel subtotals and a grand total.

    Sales and returns of a channel are unioned into one row shape and
    aggregated once. Web returns take their site from the sale line with
    the same item and order (one site per line, NULL when no sale matches).
    """
    days = date_dim.filter(F.col("d_date").between(date(first), date(last))).select("d_date_sk")

    def in_window(df, col):
        return (df.filter(day_key_between(F.col(col), first, last))
                .join(days, F.col(col) == F.col("d_date_sk"), "left_semi"))

    store_rows = _store_rows(in_window(store_sales, "ss_sold_date_sk"),
                             in_window(store_returns, "sr_returned_date_sk"), store)
    returned = in_window(web_return_rows, "wr_returned_date_sk")
    lines = returned.select(F.col("wr_item_sk").alias("ws_item_sk"), F.col("wr_order_number").alias("ws_order_number")).distinct()
    site_of_line = (web_sales.select("ws_item_sk", "ws_order_number", "ws_web_site_sk")
                    .join(lines, ["ws_item_sk", "ws_order_number"], "left_semi").distinct())
    wr = (returned
          .join(site_of_line, (F.col("wr_item_sk") == F.col("ws_item_sk"))
                & (F.col("wr_order_number") == F.col("ws_order_number")), "left"))
    web_rows = (
        in_window(web_sales, "ws_sold_date_sk").select(
            F.col("ws_web_site_sk").alias("site"), F.col("ws_ext_sales_price").alias("sales_price"),
            F.col("ws_net_profit").alias("profit"),
            F.lit(0).cast("decimal(7,2)").alias("return_amt"), F.lit(0).cast("decimal(7,2)").alias("net_loss"))
        .unionByName(wr.select(
            F.col("ws_web_site_sk").alias("site"), F.lit(0).cast("decimal(7,2)").alias("sales_price"),
            F.lit(0).cast("decimal(7,2)").alias("profit"),
            F.col("wr_return_amt").alias("return_amt"), F.col("wr_net_loss").alias("net_loss")))
        .select(F.lit("web channel").alias("channel"),
                F.concat(F.lit("web_site"), F.col("site").cast("string")).alias("id"),
                "sales_price", "profit", "return_amt", "net_loss")
    )
    per_outlet = (
        store_rows.unionByName(web_rows)
        .groupBy("channel", "id")
        .agg(F.sum("sales_price").alias("sales"), F.sum("return_amt").alias("returns"),
             (F.sum("profit") - F.sum("net_loss")).alias("profit"))
    )
    return (per_outlet.rollup("channel", "id")
            .agg(F.sum("sales").alias("sales"), F.sum("returns").alias("returns"), F.sum("profit").alias("profit"))
            .orderBy(F.asc_nulls_first("channel"), F.asc_nulls_first("id"))
            .limit(limit))


# ---------------------------------------------------------------------------
# presence across channels


def _customer_days(sales, cust_col, date_col, date_dim, lo, hi):
    days = _month_range(date_dim, lo, hi).select("d_date_sk", "d_date")
    return (sales.filter(_seq_key_range(date_col, lo, hi))
            .join(days, F.col(date_col) == F.col("d_date_sk"))
            .select(F.col(cust_col).alias("customer"), "d_date").distinct())


def customer_days_in_both(store_sales: DataFrame, web_sales: DataFrame, date_dim: DataFrame,
                          month_lo: int = 1200, month_hi: int = 1211) -> DataFrame:
    """q38: distinct (customer, day) pairs present in both channels."""
    s = _customer_days(store_sales, "ss_customer_sk", "ss_sold_date_sk", date_dim, month_lo, month_hi)
    w = _customer_days(web_sales, "ws_bill_customer_sk", "ws_sold_date_sk", date_dim, month_lo, month_hi)
    return s.intersect(w).agg(F.count(F.lit(1)).alias("count"))


def customer_days_store_only(store_sales: DataFrame, web_sales: DataFrame, date_dim: DataFrame,
                             month_lo: int = 1200, month_hi: int = 1211) -> DataFrame:
    """q87: distinct (customer, day) pairs of the store channel absent from web."""
    s = _customer_days(store_sales, "ss_customer_sk", "ss_sold_date_sk", date_dim, month_lo, month_hi)
    w = _customer_days(web_sales, "ws_bill_customer_sk", "ws_sold_date_sk", date_dim, month_lo, month_hi)
    return s.subtract(w).agg(F.count(F.lit(1)).alias("count"))


def customer_item_overlap(store_sales: DataFrame, web_sales: DataFrame, date_dim: DataFrame,
                          month_lo: int = 1200, month_hi: int = 1211) -> DataFrame:
    """q97: customer-item pairs bought only in store, only on the web, or both."""
    days = _month_range(date_dim, month_lo, month_hi).select("d_date_sk")

    def pairs(sales, cust, item, dcol):
        return (sales.filter(_seq_key_range(dcol, month_lo, month_hi) & F.col(cust).isNotNull())
                .join(days, F.col(dcol) == F.col("d_date_sk"), "left_semi")
                .select(F.col(cust).alias("customer_sk"), F.col(item).alias("item_sk"))
                .distinct())

    s = pairs(store_sales, "ss_customer_sk", "ss_item_sk", "ss_sold_date_sk").withColumn("in_store", F.lit(1))
    w = pairs(web_sales, "ws_bill_customer_sk", "ws_item_sk", "ws_sold_date_sk").withColumn("in_web", F.lit(1))
    both = s.join(w, ["customer_sk", "item_sk"], "full")
    return both.agg(
        F.count_if(F.col("in_store").isNotNull() & F.col("in_web").isNull()).alias("store_only"),
        F.count_if(F.col("in_store").isNull() & F.col("in_web").isNotNull()).alias("web_only"),
        F.count_if(F.col("in_store").isNotNull() & F.col("in_web").isNotNull()).alias("store_and_web"),
    )


def customers_never_returning(store_sales: DataFrame, store_returns: DataFrame) -> DataFrame:
    """Store customers NOT IN the returning customers, with SQL's three-valued
    logic: one NULL returning customer makes every test unknown, so the
    answer is empty.

    Written as an ordinary anti join plus an anti join against a
    zero-or-one-row "a NULL exists" marker; Spark's own null-aware plan for
    ``NOT IN`` needs the whole subquery broadcast, or falls back to a nested
    loop, neither of which survives a large returns table."""
    candidates = (store_sales.filter(F.col("ss_customer_sk").isNotNull())
                  .select(F.col("ss_customer_sk").alias("customer_sk")).distinct())
    returning = store_returns.select(F.col("sr_customer_sk").alias("r_customer_sk"))
    null_marker = (returning.filter(F.col("r_customer_sk").isNull())
                   .select(F.lit(1).alias("marker")).limit(1))
    return (candidates
            .join(returning.filter(F.col("r_customer_sk").isNotNull()).distinct(),
                  F.col("customer_sk") == F.col("r_customer_sk"), "left_anti")
            .withColumn("marker", F.lit(1))
            .join(null_marker, "marker", "left_anti")
            .select("customer_sk"))


# ---------------------------------------------------------------------------
# running totals, buckets, missing keys, returns


def cumulative_web_over_store(web_sales: DataFrame, store_sales: DataFrame, date_dim: DataFrame,
                              month_lo: int = 1200, month_hi: int = 1211, limit: int = 100) -> DataFrame:
    """q51: days when an item's cumulative web sales exceed its store sales.

    Daily sums come first, so each item's running window spans at most one
    row per day of the window."""
    days = _month_range(date_dim, month_lo, month_hi).select("d_date_sk", "d_date")
    running = Window.partitionBy("item_sk").orderBy("d_date").rowsBetween(Window.unboundedPreceding, 0)

    def cume(sales, item, price, dcol):
        return (sales.filter(_seq_key_range(dcol, month_lo, month_hi) & F.col(item).isNotNull())
                .join(days, F.col(dcol) == F.col("d_date_sk"))
                .groupBy(F.col(item).alias("item_sk"), "d_date").agg(F.sum(price).alias("daily"))
                .withColumn("cume", F.sum("daily").over(running))
                .select("item_sk", "d_date", "cume"))

    web = cume(web_sales, "ws_item_sk", "ws_sales_price", "ws_sold_date_sk").withColumnRenamed("cume", "web_sales")
    sto = cume(store_sales, "ss_item_sk", "ss_sales_price", "ss_sold_date_sk").withColumnRenamed("cume", "store_sales")
    joined = web.join(sto, ["item_sk", "d_date"], "full")
    return (
        joined
        .withColumn("web_cumulative", F.max("web_sales").over(running))
        .withColumn("store_cumulative", F.max("store_sales").over(running))
        .filter(F.col("web_cumulative") > F.col("store_cumulative"))
        .select("item_sk", "d_date", "web_sales", "store_sales", "web_cumulative", "store_cumulative")
        .orderBy("item_sk", "d_date")
        .limit(limit)
    )


STORE_ADDRESS = ["s_store_name", "s_company_id", "s_street_number", "s_street_name", "s_street_type",
                 "s_suite_number", "s_city", "s_county", "s_state", "s_zip"]


def return_delay_buckets(store_sales: DataFrame, store_returns: DataFrame, store: DataFrame,
                         date_dim: DataFrame, year: int = 2001, month: int = 8,
                         limit: int = 100) -> DataFrame:
    """q50: a month's store returns counted by days since the sale."""
    ret_days = _days(date_dim, F.col("d_year") == year, F.col("d_moy") == month).select("d_date_sk")
    returns = (store_returns.filter(_year_key_range("sr_returned_date_sk", year, month, month)
                                    & F.col("sr_customer_sk").isNotNull())
               .join(ret_days, F.col("sr_returned_date_sk") == F.col("d_date_sk"), "left_semi"))
    sales = store_sales.join(date_dim.select("d_date_sk"), F.col("ss_sold_date_sk") == F.col("d_date_sk"),
                             "left_semi")
    delay = F.col("sr_returned_date_sk") - F.col("ss_sold_date_sk")
    return (
        sales.join(returns, (F.col("ss_ticket_number") == F.col("sr_ticket_number"))
                   & (F.col("ss_item_sk") == F.col("sr_item_sk"))
                   & (F.col("ss_customer_sk") == F.col("sr_customer_sk")))
        .join(store, F.col("ss_store_sk") == F.col("s_store_sk"))
        .groupBy(*STORE_ADDRESS)
        .agg(F.count_if(delay <= 30).alias("d30"),
             F.count_if((delay > 30) & (delay <= 60)).alias("d31_60"),
             F.count_if((delay > 60) & (delay <= 90)).alias("d61_90"),
             F.count_if((delay > 90) & (delay <= 120)).alias("d91_120"),
             F.count_if(delay > 120).alias("d120_plus"))
        .orderBy(*STORE_ADDRESS)
        .limit(limit)
    )


def missing_key_sales(store_sales: DataFrame, web_sales: DataFrame, item: DataFrame,
                      date_dim: DataFrame, limit: int = 100) -> DataFrame:
    """q76: count and value of lines missing a foreign key, per channel."""
    store_part = store_sales.filter(F.col("ss_store_sk").isNull()).select(
        F.lit("store").alias("channel"), F.col("ss_store_sk").alias("col_name"),
        F.col("ss_sold_date_sk").alias("date_sk"), F.col("ss_item_sk").alias("item_sk"),
        F.col("ss_ext_sales_price").alias("ext_sales_price"))
    web_part = web_sales.filter(F.col("ws_ship_customer_sk").isNull()).select(
        F.lit("web").alias("channel"), F.col("ws_ship_customer_sk").alias("col_name"),
        F.col("ws_sold_date_sk").alias("date_sk"), F.col("ws_item_sk").alias("item_sk"),
        F.col("ws_ext_sales_price").alias("ext_sales_price"))
    return (
        store_part.unionByName(web_part)
        .join(item.select("i_item_sk", "i_category"), F.col("item_sk") == F.col("i_item_sk"))
        .join(date_dim.select("d_date_sk", "d_year", "d_qoy"), F.col("date_sk") == F.col("d_date_sk"))
        .groupBy("channel", "col_name", "d_year", "d_qoy", "i_category")
        .agg(F.count(F.lit(1)).alias("sales_cnt"), F.sum("ext_sales_price").alias("sales_amt"))
        .orderBy("channel", "col_name", "d_year", "d_qoy", "i_category")
        .limit(limit)
    )


def sales_net_of_reason_returns(store_sales: DataFrame, store_returns: DataFrame,
                                reason_sk: int = 28, limit: int = 100) -> DataFrame:
    """q93: customer sales net of quantities returned for one reason."""
    returns = store_returns.filter(F.col("sr_reason_sk") == reason_sk).select(
        "sr_item_sk", "sr_ticket_number", "sr_return_quantity")
    act = F.when(F.col("sr_return_quantity").isNotNull(),
                 (F.col("ss_quantity") - F.col("sr_return_quantity")) * F.col("ss_sales_price")
                 ).otherwise(F.col("ss_quantity") * F.col("ss_sales_price"))
    return (
        store_sales.join(returns, (F.col("ss_item_sk") == F.col("sr_item_sk"))
                         & (F.col("ss_ticket_number") == F.col("sr_ticket_number")))
        .groupBy("ss_customer_sk").agg(F.sum(act).alias("sumsales"))
        .orderBy(F.asc_nulls_first("sumsales"), "ss_customer_sk")
        .limit(limit)
    )


def _shipped_in_window(web_sales, date_dim, first, last):
    days = date_dim.filter(F.col("d_date").between(date(first), date(last))).select("d_date_sk")
    return (web_sales.filter(day_key_between(F.col("ws_ship_date_sk"), first, last))
            .join(days, F.col("ws_ship_date_sk") == F.col("d_date_sk"), "left_semi"))


def _multi_warehouse_orders(web_sales):
    """Orders with lines from at least two different (non-NULL) warehouses.

    min != max over an order is the same test as a self-join looking for a
    line with another warehouse, at the cost of one hash aggregate."""
    return (web_sales.groupBy(F.col("ws_order_number").alias("mw_order"))
            .agg(F.min("ws_warehouse_sk").alias("lo"), F.max("ws_warehouse_sk").alias("hi"))
            .filter(F.col("lo") != F.col("hi")).select("mw_order"))


def _order_totals(lines):
    return lines.agg(F.count_distinct("ws_order_number").alias("order_count"),
                     F.sum("ws_ext_ship_cost").alias("total_shipping_cost"),
                     F.sum("ws_net_profit").alias("total_net_profit"))


def unreturned_split_shipments(web_sales: DataFrame, web_return_rows: DataFrame, date_dim: DataFrame,
                               first: str = "1999-02-01", last: str = "1999-04-02") -> DataFrame:
    """q94: orders shipped in a window from several warehouses, never returned."""
    returned = web_return_rows.select(F.col("wr_order_number").alias("r_order"))
    lines = (_shipped_in_window(web_sales, date_dim, first, last)
             .filter(F.col("ws_warehouse_sk").isNotNull())
             .join(_multi_warehouse_orders(web_sales), F.col("ws_order_number") == F.col("mw_order"), "left_semi")
             .join(returned, F.col("ws_order_number") == F.col("r_order"), "left_anti"))
    return _order_totals(lines)


def returned_split_shipments(web_sales: DataFrame, web_return_rows: DataFrame, date_dim: DataFrame,
                             first: str = "1999-02-01", last: str = "1999-04-02") -> DataFrame:
    """q95: returned orders shipped in a window from several warehouses."""
    returned = web_return_rows.select(F.col("wr_order_number").alias("r_order"))
    lines = (_shipped_in_window(web_sales, date_dim, first, last)
             .join(_multi_warehouse_orders(web_sales), F.col("ws_order_number") == F.col("mw_order"), "left_semi")
             .join(returned, F.col("ws_order_number") == F.col("r_order"), "left_semi"))
    return _order_totals(lines)


# ---------------------------------------------------------------------------
# probes


def point_scan(store_sales: DataFrame, item_sk: int = 1) -> DataFrame:
    """All lines of one item; the equality is pushed into the Parquet scan."""
    return (store_sales.filter(F.col("ss_item_sk") == item_sk)
            .select("ss_ticket_number", "ss_item_sk", "ss_sold_date_sk", "ss_quantity", "ss_net_paid"))


def range_scan(store_sales: DataFrame, lo: int = 2451180, hi: int = 2451269) -> DataFrame:
    """Projection over a day-key range: pruned columns, pushed range."""
    return (store_sales.filter(F.col("ss_sold_date_sk").between(lo, hi))
            .select("ss_sold_date_sk", "ss_item_sk", "ss_ticket_number", "ss_sales_price", "ss_net_profit"))


def fact_join_count(store_sales: DataFrame, store_returns: DataFrame) -> DataFrame:
    """Sale-return pairs on item and ticket. Each side is counted per key
    first, so repeated or hot keys join as one row and multiply counts."""
    s = store_sales.groupBy("ss_item_sk", "ss_ticket_number").agg(F.count(F.lit(1)).alias("ns"))
    r = store_returns.groupBy("sr_item_sk", "sr_ticket_number").agg(F.count(F.lit(1)).alias("nr"))
    return (s.join(r, (F.col("ss_item_sk") == F.col("sr_item_sk"))
                   & (F.col("ss_ticket_number") == F.col("sr_ticket_number")))
            .agg(F.coalesce(F.sum(F.col("ns") * F.col("nr")), F.lit(0)).cast("bigint").alias("matched")))


def self_join_key_count(store_sales: DataFrame) -> DataFrame:
    """Ordered pairs of lines with equal item and ticket: a key seen k times
    gives k*k pairs, so one aggregation replaces the self-join."""
    return (store_sales.groupBy("ss_item_sk", "ss_ticket_number").agg(F.count(F.lit(1)).alias("k"))
            .agg(F.coalesce(F.sum(F.col("k") * F.col("k")), F.lit(0)).cast("bigint").alias("pairs")))


def star_aggregate(store_sales: DataFrame, date_dim: DataFrame, item: DataFrame, store: DataFrame,
                   year: int = 2000, state: str = "TN", limit: int = 100) -> DataFrame:
    """Fact joined to date, item and store with four averages per item id."""
    days = _days(date_dim, F.col("d_year") == year).select("d_date_sk")
    stores = store.filter(F.col("s_state") == state).select("s_store_sk")
    return (
        store_sales.filter(_year_key_range("ss_sold_date_sk", year))
        .join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"), "left_semi")
        .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"), "left_semi")
        .join(item.select("i_item_sk", "i_item_id"), F.col("ss_item_sk") == F.col("i_item_sk"))
        .groupBy("i_item_id")
        .agg(F.avg("ss_quantity").alias("agg1"), F.avg("ss_list_price").alias("agg2"),
             F.avg("ss_coupon_amt").alias("agg3"), F.avg("ss_sales_price").alias("agg4"))
        .orderBy("i_item_id")
        .limit(limit)
    )


# ---------------------------------------------------------------------------
# runners: read the tables under a root and run the report with defaults


def run_q1(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return high_return_customers(t.store_returns, t.store, t.date_dim)


def run_q3(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return brand_sales_for_maker(t.store_sales, t.item, t.date_dim)


def run_q5(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return channel_profit_rollup(t.store_sales, t.store_returns, t.store, t.web_sales,
                                 web_returns(t.web_return_lines), t.date_dim)


def run_q9(spark: SparkSession, root: str) -> DataFrame:
    return quantity_band_stats(Tables(spark, root).store_sales)


def run_q12(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return web_class_share(t.web_sales, t.item, t.date_dim)


def run_q36(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_margin_rank(t.store_sales, t.item, t.store, t.date_dim)


def run_q38(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_days_in_both(t.store_sales, t.web_sales, t.date_dim)


def run_q42(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_sales_for_manager(t.store_sales, t.item, t.date_dim)


def run_q43(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return weekday_store_sales(t.store_sales, t.store, t.date_dim)


def run_q44(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return best_and_worst_items(t.store_sales, t.item)


def run_q47(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return brand_store_monthly_outliers(t.store_sales, t.item, t.store, t.date_dim)


def run_q50(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return return_delay_buckets(t.store_sales, t.store_returns, t.store, t.date_dim)


def run_q51(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cumulative_web_over_store(t.web_sales, t.store_sales, t.date_dim)


def run_q52(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return brand_sales_for_manager_by_year(t.store_sales, t.item, t.date_dim)


def run_q55(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return brand_sales_for_manager(t.store_sales, t.item, t.date_dim)


def run_q65(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return low_revenue_items(t.store_sales, t.store, t.item, t.date_dim)


def run_q67(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_sales_per_category(t.store_sales, t.item, t.store, t.date_dim)


def run_q70(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return state_profit_rank(t.store_sales, t.store, t.date_dim)


def run_q76(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missing_key_sales(t.store_sales, t.web_sales, t.item, t.date_dim)


def run_q87(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_days_store_only(t.store_sales, t.web_sales, t.date_dim)


def run_q88(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return morning_half_hour_counts(t.store_sales, t.store)


def run_q89(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return class_store_monthly_outliers(t.store_sales, t.item, t.store, t.date_dim)


def run_q93(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_net_of_reason_returns(t.store_sales, t.store_returns)


def run_q94(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unreturned_split_shipments(t.web_sales, web_returns(t.web_return_lines), t.date_dim)


def run_q95(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return returned_split_shipments(t.web_sales, web_returns(t.web_return_lines), t.date_dim)


def run_q96(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return evening_half_hour_count(t.store_sales, t.store)


def run_q97(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_item_overlap(t.store_sales, t.web_sales, t.date_dim)


def run_q98(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return store_class_share(t.store_sales, t.item, t.date_dim)


def run_ss_max(spark: SparkSession, root: str) -> DataFrame:
    return store_sales_load_report(Tables(spark, root).store_sales)


def run_not_in_returns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customers_never_returning(t.store_sales, t.store_returns)


def run_point_scan(spark: SparkSession, root: str) -> DataFrame:
    return point_scan(Tables(spark, root).store_sales)


def run_range_scan(spark: SparkSession, root: str) -> DataFrame:
    return range_scan(Tables(spark, root).store_sales)


def run_fact_join(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fact_join_count(t.store_sales, t.store_returns)


def run_self_join_key(spark: SparkSession, root: str) -> DataFrame:
    return self_join_key_count(Tables(spark, root).store_sales)


def run_star_aggregate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return star_aggregate(t.store_sales, t.date_dim, t.item, t.store)


def run_preset_pruned(spark: SparkSession, root: str) -> DataFrame:
    """All store reports, one row each: name, row count and fingerprint. Every
    report limits the sale-day key to its own window, so a day-partitioned fact
    is pruned before any join."""
    from quarry.operators.fingerprint import fingerprint
    from quarry.plans import channels
    reports = {
        "q3": run_q3, "q34": channels.run_large_tickets, "q42": run_q42, "q43": run_q43, "q52": run_q52, "q53": run_q53,
        "q55": run_q55, "q59": run_q59, "q63": run_q63, "q65": run_q65, "q73": channels.run_small_tickets,
        "q79": channels.run_monday_tickets, "q89": run_q89, "q98": run_q98, "ss_max": run_ss_max,
    }
    parts = [fingerprint(run(spark, root)).select(F.lit(name).alias("report"), "row_count", "fingerprint")
             for name, run in reports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Quantity bands of q28 with their list-price, coupon and wholesale-cost
# windows (each window is [start, start + width]): values of the benchmark.
Q28_BANDS = [
    ((0, 5), 8, 459, 57), ((6, 10), 90, 2323, 31), ((11, 15), 142, 12214, 79),
    ((16, 20), 135, 6071, 38), ((21, 25), 122, 836, 17), ((26, 30), 154, 7326, 7),
]


def price_band_statistics(store_sales: DataFrame, bands=None) -> DataFrame:
    """q28: mean, count and distinct count of list price in six quantity
    bands, each with alternative price, coupon and cost windows.

    The bands don't overlap, so a line has one band at most. Lines are counted
    by band and price first; what is left has a row for each price."""
    bands = bands or Q28_BANDS
    band = F.coalesce(*(F.when(
        F.col("ss_quantity").between(lo, hi) & (F.col("ss_list_price").between(lp, lp + 10) | F.col("ss_coupon_amt").between(ca, ca + 1000)
                                                | F.col("ss_wholesale_cost").between(wc, wc + 20)), k)
        for k, ((lo, hi), lp, ca, wc) in enumerate(bands, start=1)))
    lowest, highest = min(b[0][0] for b in bands), max(b[0][1] for b in bands)
    prices = (store_sales.filter(F.col("ss_quantity").between(lowest, highest) & F.col("ss_list_price").isNotNull())
              .withColumn("band", band).filter("band is not null").groupBy("band", "ss_list_price").agg(F.count(F.lit(1)).alias("n")))
    aggs = []
    for k in range(1, len(bands) + 1):
        n = F.sum(F.when(F.col("band") == k, F.col("n")))
        total = F.sum(F.when(F.col("band") == k, F.col("n") * F.col("ss_list_price")))
        aggs += [(total / n).cast("decimal(11,6)").alias(f"b{k}_lp"), F.coalesce(n, F.lit(0)).alias(f"b{k}_cnt"),
                 F.count(F.when(F.col("band") == k, 1)).alias(f"b{k}_cntd")]
    return prices.agg(*aggs)


# Category, class and brand combinations of q53 and q63: values of the benchmark.
Q53_GROUPS = [
    (("Books", "Children", "Electronics"), ("personal", "portable", "reference", "self-help"),
     ("scholaramalgamalg #14", "scholaramalgamalg #7", "exportiunivamalg #9", "scholaramalgamalg #9")),
    (("Women", "Music", "Men"), ("accessories", "classical", "fragrances", "pants"),
     ("amalgimporto #1", "edu packscholar #1", "exportiimporto #1", "importoamalg #1")),
]


def _period_outliers(store_sales, item, store, date_dim, key: str, period: str, avg_name: str,
                     month_lo: int, month_hi: int):
    cond = None
    for cats, classes, brands in Q53_GROUPS:
        c = F.col("i_category").isin(*cats) & F.col("i_class").isin(*classes) & F.col("i_brand").isin(*brands)
        cond = c if cond is None else (cond | c)
    days = _month_range(date_dim, month_lo, month_hi).select("d_date_sk", period)
    grouped = (store_sales.filter(_seq_key_range("ss_sold_date_sk", month_lo, month_hi))
               .join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
               .join(item.filter(cond).select("i_item_sk", key), F.col("ss_item_sk") == F.col("i_item_sk"))
               .join(store.select("s_store_sk"), F.col("ss_store_sk") == F.col("s_store_sk"), "left_semi")
               .groupBy(key, period).agg(F.sum("ss_sales_price").alias("sum_sales")))
    mean = F.avg("sum_sales").over(Window.partitionBy(key))
    return (grouped.withColumn(avg_name, mean)
            .filter((F.col(avg_name) > 0) & (F.abs(F.col("sum_sales") - F.col(avg_name)) / F.col(avg_name) > 0.1))
            .select(key, "sum_sales", avg_name))


def manufacturer_quarter_outliers(store_sales: DataFrame, item: DataFrame, store: DataFrame, date_dim: DataFrame,
                                  month_lo: int = 1200, month_hi: int = 1211, limit: int = 100) -> DataFrame:
    """q53: maker quarters over 10% from the maker's quarterly mean."""
    return (_period_outliers(store_sales, item, store, date_dim, "i_manufact_id", "d_qoy", "avg_quarterly_sales",
                             month_lo, month_hi)
            .orderBy("avg_quarterly_sales", "sum_sales", "i_manufact_id").limit(limit))


def manager_month_outliers(store_sales: DataFrame, item: DataFrame, store: DataFrame, date_dim: DataFrame,
                           month_lo: int = 1200, month_hi: int = 1211, limit: int = 100) -> DataFrame:
    """q63: manager months over 10% from the manager's monthly mean."""
    return (_period_outliers(store_sales, item, store, date_dim, "i_manager_id", "d_moy", "avg_monthly_sales",
                             month_lo, month_hi)
            .orderBy("i_manager_id", "avg_monthly_sales", "sum_sales").limit(limit))


def self_join_many_count(store_sales: DataFrame) -> DataFrame:
    """Many-to-many self-join on item, counted: an item sold k times gives
    k*k ordered pairs, so one aggregation replaces a join whose output
    grows with the square of the most popular item's sales."""
    return (store_sales.groupBy("ss_item_sk").agg(F.count(F.lit(1)).alias("k"))
            .agg(F.coalesce(F.sum(F.col("k") * F.col("k")), F.lit(0)).cast("bigint").alias("pairs")))


def two_dimension_probe(store_sales: DataFrame, date_dim: DataFrame, item: DataFrame, year: int = 2000) -> DataFrame:
    """Fact lines of a year joined to the calendar and item dimensions."""
    days = _days(date_dim, F.col("d_year") == year).select("d_date_sk", "d_date")
    return (store_sales.filter(_year_key_range("ss_sold_date_sk", year))
            .join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
            .join(item.select("i_item_sk", "i_brand"), F.col("ss_item_sk") == F.col("i_item_sk"))
            .select("ss_ticket_number", "ss_item_sk", "d_date", "i_brand", "ss_net_paid"))


def run_q28(spark: SparkSession, root: str) -> DataFrame:
    return price_band_statistics(Tables(spark, root).store_sales)


def run_q53(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return manufacturer_quarter_outliers(t.store_sales, t.item, t.store, t.date_dim)


def run_q63(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return manager_month_outliers(t.store_sales, t.item, t.store, t.date_dim)


def run_self_join_many(spark: SparkSession, root: str) -> DataFrame:
    return self_join_many_count(Tables(spark, root).store_sales)


def run_two_dimensions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return two_dimension_probe(t.store_sales, t.date_dim, t.item)


def weekday_sales_year_over_year(store_sales: DataFrame, store: DataFrame, date_dim: DataFrame,
                                 month_lo: int = 1212, limit: int = 100) -> DataFrame:
    """q59: per store id and week, each weekday's sales over the same
    weekday 52 weeks later.

    Weekly sums per store come first (a small table); as in the benchmark
    wording each week is then joined back to its calendar days inside each
    12-month window, which repeats week rows once per day in the window, and
    the two years are matched on store id (shared by store versions)."""
    dn = F.col("d_day_name")
    sums = [F.sum(F.when(dn == day, F.col("ss_sales_price"))).alias(f"{day[:3].lower()}_sales") for day in WEEKDAYS]
    weekly = (store_sales.filter(_seq_key_range("ss_sold_date_sk", month_lo - 1, month_lo + 24))
              .join(date_dim.select("d_date_sk", "d_week_seq", "d_day_name"),
                               F.col("ss_sold_date_sk") == F.col("d_date_sk"))
              .groupBy("d_week_seq", "ss_store_sk").agg(*sums))
    cols = [f"{day[:3].lower()}_sales" for day in WEEKDAYS]

    def year(lo, suffix):
        days = date_dim.filter(F.col("d_month_seq").between(lo, lo + 11)).select(F.col("d_week_seq").alias("wk"))
        return (weekly.join(days, F.col("d_week_seq") == F.col("wk"))
                .join(store.select("s_store_sk", "s_store_name", "s_store_id"), F.col("ss_store_sk") == F.col("s_store_sk"))
                .select(F.col("s_store_name").alias(f"s_store_name{suffix}"), F.col("s_store_id").alias(f"s_store_id{suffix}"),
                        F.col("d_week_seq").alias(f"d_week_seq{suffix}"), *[F.col(c).alias(f"{c}{suffix}") for c in cols]))

    y, x = year(month_lo, "1"), year(month_lo + 12, "2")
    ratios = [F.try_divide(F.col(f"{c}1"), F.col(f"{c}2")).cast("double").alias(f"{c}_ratio") for c in cols]
    out = (y.join(x, (F.col("s_store_id1") == F.col("s_store_id2")) & (F.col("d_week_seq1") == F.col("d_week_seq2") - 52))
           .select("s_store_name1", "s_store_id1", "d_week_seq1", *ratios))
    return out.orderBy("s_store_name1", "s_store_id1", "d_week_seq1", *[f"{c}_ratio" for c in cols]).limit(limit)


def run_q59(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return weekday_sales_year_over_year(t.store_sales, t.store, t.date_dim)
