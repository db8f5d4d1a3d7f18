"""Relational building blocks, each shown as a small job over the retail,
order and web-log tables.

Every function takes ``(spark, root)``, reads the tables it needs and
returns a DataFrame built from the operator it demonstrates: projections,
filters, joins and subqueries, aggregations, windows, sorts, set
operations and scalar functions. They are the pieces the reports are made
of, runnable and checkable on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import Tables

# ---------------------------------------------------------------------------
# projections, filters and predicates


def project_chain(spark: SparkSession, root: str) -> DataFrame:
    """Four successive ``+ 1`` projections, which Catalyst folds into one."""
    df = Tables(spark, root).store_sales.select("ss_ticket_number", "ss_item_sk",
                                                F.col("ss_item_sk").alias("v"))
    for _ in range(4):
        df = df.select("ss_ticket_number", "ss_item_sk", (F.col("v") + 1).alias("v"))
    return df.withColumnRenamed("v", "item_plus_4")


def filter_chain(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose ticket number is a multiple of none of 100, 101, 102, 103,
    as four chained filters."""
    df = Tables(spark, root).store_sales.select("ss_ticket_number", "ss_item_sk")
    for d in (100, 101, 102, 103):
        df = df.filter(F.pmod(F.col("ss_ticket_number"), F.lit(d)) != 0)
    return df


def filter_range(spark: SparkSession, root: str) -> DataFrame:
    """Comparisons and an inclusive BETWEEN, pushed into the scan."""
    return (Tables(spark, root).store_sales
            .filter(F.col("ss_sales_price").between(10, 50) & (F.col("ss_quantity") < 20))
            .select("ss_ticket_number", "ss_item_sk", "ss_quantity", "ss_sales_price"))


def filter_in_list(spark: SparkSession, root: str) -> DataFrame:
    """``x IN (literals)``."""
    return (Tables(spark, root).item.filter(F.col("i_category").isin("Books", "Home", "Sports"))
            .select("i_item_sk", "i_category"))


def filter_like(spark: SparkSession, root: str) -> DataFrame:
    """Prefix, suffix and infix ``LIKE`` with a ``NOT LIKE``."""
    item = Tables(spark, root).item
    return (item.filter((F.col("i_color").like("p%") | F.col("i_product_name").like("%ought")
                         | F.col("i_item_desc").like("%the%"))
                        & ~F.col("i_brand").like("%#1"))
            .select("i_item_sk", "i_color", "i_brand"))


def filter_null(spark: SparkSession, root: str) -> DataFrame:
    """``IS NULL`` and ``IS NOT NULL``."""
    return (Tables(spark, root).store_sales
            .filter(F.col("ss_customer_sk").isNull() & F.col("ss_store_sk").isNotNull())
            .select("ss_ticket_number", "ss_item_sk", "ss_store_sk"))


def filter_disjunction(spark: SparkSession, root: str) -> DataFrame:
    """An OR of AND groups over a join; the join key, common to every
    branch, is stated once so it stays an equi-join."""
    t = Tables(spark, root)
    band = ((F.col("i_category") == "Books") & F.col("ss_quantity").between(1, 10)) | \
           ((F.col("i_category") == "Music") & F.col("ss_quantity").between(11, 20)) | \
           ((F.col("i_category") == "Home") & F.col("ss_quantity").between(21, 30))
    return (t.store_sales.join(t.item, F.col("ss_item_sk") == F.col("i_item_sk")).filter(band)
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("ss_ext_sales_price").alias("revenue")))


def case_when(spark: SparkSession, root: str) -> DataFrame:
    """Searched and simple CASE."""
    q = F.col("ss_quantity")
    return Tables(spark, root).store_sales.select(
        "ss_ticket_number", "ss_item_sk",
        F.when(q < 20, "small").when(q < 60, "medium").when(q.isNotNull(), "large").alias("size_band"),
        F.when(F.col("ss_store_sk") == 1, "first").when(F.col("ss_store_sk") == 2, "second")
        .otherwise("other").alias("store_label"))


def cte_reuse(spark: SparkSession, root: str) -> DataFrame:
    """One derived relation used twice: stores whose revenue equals the
    largest store revenue."""
    revenue = (Tables(spark, root).store_sales.groupBy("ss_store_sk")
               .agg(F.sum("ss_ext_sales_price").alias("revenue")))
    return revenue.filter(F.col("revenue") == revenue.select(F.max("revenue")).scalar())


# ---------------------------------------------------------------------------
# joins and subqueries


def _returns_by_store(t: Tables) -> DataFrame:
    return t.store_returns.groupBy("sr_store_sk").agg(F.count(F.lit(1)).alias("returns"))


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (t.store_sales.join(t.item, F.col("ss_item_sk") == F.col("i_item_sk"))
            .select("ss_ticket_number", "ss_item_sk", "i_category"))


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """Left outer join with an extra condition in ON: every store, with its
    returns counted only for reasons below 10. Returns are counted by store
    before the join, so a busy store is one row in it."""
    t = Tables(spark, root)
    returns = (t.store_returns.filter(F.col("sr_reason_sk") < 10)
               .groupBy("sr_store_sk").agg(F.count("sr_item_sk").alias("returns")))
    return (t.store.join(returns, F.col("s_store_sk") == F.col("sr_store_sk"), "left")
            .groupBy("s_store_sk").agg(F.coalesce(F.sum("returns"), F.lit(0)).alias("returns")))


def join_right(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (_returns_by_store(t).join(t.store, F.col("sr_store_sk") == F.col("s_store_sk"), "right")
            .select("s_store_sk", F.coalesce("returns", F.lit(0)).alias("returns")))


def join_full(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of per-store sales and returns counts."""
    t = Tables(spark, root)
    sales = t.store_sales.groupBy("ss_store_sk").agg(F.count(F.lit(1)).alias("sales"))
    return (sales.join(_returns_by_store(t), F.col("ss_store_sk") == F.col("sr_store_sk"), "full")
            .select(F.coalesce("ss_store_sk", "sr_store_sk").alias("store_sk"), "sales", "returns"))


def join_broadcast(spark: SparkSession, root: str) -> DataFrame:
    """Star join with the fixed-size store dimension broadcast by hint."""
    t = Tables(spark, root)
    return (t.store_sales.join(F.broadcast(t.store), F.col("ss_store_sk") == F.col("s_store_sk"))
            .groupBy("s_state").agg(F.sum("ss_net_paid").alias("net_paid")))


def join_sort_merge(spark: SparkSession, root: str) -> DataFrame:
    """Fact-to-fact join forced to a sort-merge join."""
    t = Tables(spark, root)
    r = t.store_returns.hint("merge")
    return (t.store_sales.join(r, (F.col("ss_item_sk") == F.col("sr_item_sk"))
                               & (F.col("ss_ticket_number") == F.col("sr_ticket_number")))
            .agg(F.count(F.lit(1)).alias("matched")))


def join_theta(spark: SparkSession, root: str) -> DataFrame:
    """Equal keys plus an inequality: returns made over 30 days after the sale."""
    t = Tables(spark, root)
    return (t.store_sales.join(t.store_returns, (F.col("ss_item_sk") == F.col("sr_item_sk"))
                               & (F.col("ss_ticket_number") == F.col("sr_ticket_number"))
                               & (F.col("sr_returned_date_sk") > F.col("ss_sold_date_sk") + 30))
            .select("ss_ticket_number", "ss_item_sk", "ss_sold_date_sk", "sr_returned_date_sk"))


def join_band(spark: SparkSession, root: str) -> DataFrame:
    """Equal key plus a value band: items whose mean web unit price is within
    10% of their mean store unit price."""
    t = Tables(spark, root)
    s = t.store_sales.groupBy(F.col("ss_item_sk").alias("item")).agg(
        F.avg("ss_sales_price").cast("double").alias("store_price"))
    w = t.web_sales.groupBy(F.col("ws_item_sk").alias("w_item")).agg(
        F.avg("ws_sales_price").cast("double").alias("web_price"))
    return s.join(w, (F.col("item") == F.col("w_item"))
                  & F.col("web_price").between(F.col("store_price") * 0.9, F.col("store_price") * 1.1)) \
        .select("item", "store_price", "web_price")


def join_cross(spark: SparkSession, root: str) -> DataFrame:
    """The product of single-row aggregates, computed as one aggregation with
    conditional parts instead of a nested-loop join of separate scans."""
    q = F.col("ss_quantity")
    return Tables(spark, root).store_sales.agg(
        F.avg(F.when(q.between(0, 5), F.col("ss_list_price"))).alias("b1_lp"),
        F.count(F.when(q.between(0, 5), F.col("ss_list_price"))).alias("b1_cnt"),
        F.avg(F.when(q.between(6, 10), F.col("ss_list_price"))).alias("b2_lp"),
        F.count(F.when(q.between(6, 10), F.col("ss_list_price"))).alias("b2_cnt"))


def join_semi(spark: SparkSession, root: str) -> DataFrame:
    """EXISTS: items sold in store that were also returned. Each returned item
    enters the join once, however often it came back."""
    t = Tables(spark, root)
    returned = t.store_returns.select("sr_item_sk").distinct()
    return (t.item.join(returned, F.col("i_item_sk") == F.col("sr_item_sk"), "left_semi")
            .select("i_item_sk"))


def join_anti(spark: SparkSession, root: str) -> DataFrame:
    """NOT EXISTS: store lines that were never returned."""
    t = Tables(spark, root)
    return (t.store_sales.join(t.store_returns, (F.col("ss_item_sk") == F.col("sr_item_sk"))
                               & (F.col("ss_ticket_number") == F.col("sr_ticket_number")), "left_anti")
            .select("ss_ticket_number", "ss_item_sk"))


def join_existence(spark: SparkSession, root: str) -> DataFrame:
    """EXISTS under OR: store customers who also bought on the web or also
    returned something. Each existence test is a distinct key set joined as
    a flag, so the OR needs no nested loop."""
    t = Tables(spark, root)
    cust = t.store_sales.filter(F.col("ss_customer_sk").isNotNull()).select(
        F.col("ss_customer_sk").alias("c")).distinct()
    web = t.web_sales.select(F.col("ws_bill_customer_sk").alias("w"), F.lit(True).alias("on_web")).distinct()
    ret = t.store_returns.select(F.col("sr_customer_sk").alias("r"), F.lit(True).alias("returned")).distinct()
    return (cust.join(web, F.col("c") == F.col("w"), "left").join(ret, F.col("c") == F.col("r"), "left")
            .filter(F.col("on_web").isNotNull() | F.col("returned").isNotNull())
            .select(F.col("c").alias("customer_sk")))


def subquery_scalar(spark: SparkSession, root: str) -> DataFrame:
    """Compare with one global value: items priced above the mean price."""
    item = Tables(spark, root).item
    mean = item.select(F.avg("i_current_price")).scalar()
    return item.filter(F.col("i_current_price") > mean).select("i_item_sk", "i_current_price")


def subquery_correlated(spark: SparkSession, root: str) -> DataFrame:
    """Compare with a per-key aggregate: lines above 1.2 times their item's
    mean quantity, as an aggregate joined back (decorrelated)."""
    sales = Tables(spark, root).store_sales
    mean = sales.groupBy(F.col("ss_item_sk").alias("m_item")).agg(F.avg("ss_quantity").alias("mean_qty"))
    return (sales.join(mean, F.col("ss_item_sk") == F.col("m_item"))
            .filter(F.col("ss_quantity") > 1.2 * F.col("mean_qty"))
            .select("ss_ticket_number", "ss_item_sk", "ss_quantity"))


# ---------------------------------------------------------------------------
# aggregations


def agg_global(spark: SparkSession, root: str) -> DataFrame:
    p = F.col("ss_net_paid")
    return Tables(spark, root).store_sales.agg(F.sum(p).alias("total"), F.avg(p).alias("mean"),
                                               F.count(p).alias("n"), F.stddev_samp(p).alias("stddev"))


def agg_expression(spark: SparkSession, root: str) -> DataFrame:
    """SUM of a ten-term expression."""
    cols = ["ss_wholesale_cost", "ss_list_price", "ss_sales_price", "ss_ext_discount_amt", "ss_ext_sales_price",
            "ss_ext_wholesale_cost", "ss_ext_list_price", "ss_ext_tax", "ss_coupon_amt", "ss_net_paid"]
    expr = F.col(cols[0])
    for c in cols[1:]:
        expr = expr + F.col(c)
    return Tables(spark, root).store_sales.agg(F.sum(expr).alias("total"))


def agg_min_max(spark: SparkSession, root: str) -> DataFrame:
    return (Tables(spark, root).store_sales.groupBy("ss_store_sk")
            .agg(F.min("ss_sales_price").alias("min_price"), F.max("ss_sales_price").alias("max_price")))


def agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).store_sales.agg(
        F.count(F.lit(1)).alias("rows"), F.count("ss_customer_sk").alias("with_customer"),
        F.count_distinct("ss_customer_sk").alias("customers"))


def select_distinct(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).store_sales.select("ss_store_sk", "ss_promo_sk").distinct()


def agg_having(spark: SparkSession, root: str) -> DataFrame:
    """Tickets with over 10 units in total."""
    return (Tables(spark, root).store_sales.groupBy("ss_ticket_number")
            .agg(F.sum("ss_quantity").alias("units")).filter(F.col("units") > 10))


def agg_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Store sales per weekday as columns, with the value list given so no
    extra pass is needed to find it."""
    t = Tables(spark, root)
    days = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    return (t.store_sales.join(t.date_dim, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
            .groupBy("ss_store_sk").pivot("d_day_name", days).agg(F.sum("ss_sales_price")))


def agg_rollup(spark: SparkSession, root: str) -> DataFrame:
    """ROLLUP with GROUPING(), so real NULL groups stay apart from subtotals."""
    t = Tables(spark, root)
    return (t.store_sales.join(t.item, F.col("ss_item_sk") == F.col("i_item_sk"))
            .rollup("i_category", "i_class")
            .agg(F.sum("ss_net_paid").alias("net_paid"), F.grouping("i_category").alias("g_category"),
                 F.grouping("i_class").alias("g_class")))


def agg_variation(spark: SparkSession, root: str) -> DataFrame:
    """Sample deviation over the mean, NULL for a zero mean or one value."""
    q = F.col("ss_quantity")
    return (Tables(spark, root).store_sales.groupBy("ss_item_sk")
            .agg(F.try_divide(F.stddev_samp(q), F.avg(q)).alias("variation")))


def agg_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Exact median per store."""
    return (Tables(spark, root).store_sales.groupBy("ss_store_sk")
            .agg(F.percentile(F.col("ss_sales_price").cast("double"), 0.5).alias("median_price")))


def agg_first(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable representative per group: the item of the smallest
    ticket number."""
    return (Tables(spark, root).store_sales.groupBy("ss_store_sk")
            .agg(F.min_by("ss_item_sk", F.struct("ss_ticket_number", "ss_item_sk")).alias("first_item")))


# ---------------------------------------------------------------------------
# windows (always over aggregated rows)


def _item_revenue(t: Tables) -> DataFrame:
    return (t.store_sales.join(t.item, F.col("ss_item_sk") == F.col("i_item_sk"))
            .groupBy("i_category", "i_class", "i_item_sk").agg(F.sum("ss_ext_sales_price").alias("revenue")))


def window_rank(spark: SparkSession, root: str) -> DataFrame:
    w = Window.partitionBy("i_category").orderBy(F.desc("revenue"))
    return _item_revenue(Tables(spark, root)).withColumn("rnk", F.rank().over(w))


def window_dense_rank(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sale days numbered newest first, per store."""
    days = Tables(spark, root).store_sales.select("ss_store_sk", "ss_sold_date_sk").distinct()
    return days.withColumn("n", F.dense_rank().over(
        Window.partitionBy("ss_store_sk").orderBy(F.desc("ss_sold_date_sk"))))


def window_share(spark: SparkSession, root: str) -> DataFrame:
    w = Window.partitionBy("i_class")
    return _item_revenue(Tables(spark, root)).withColumn(
        "share", F.try_divide(F.col("revenue") * 100, F.sum("revenue").over(w)).cast("double"))


def window_deviation(spark: SparkSession, root: str) -> DataFrame:
    w = Window.partitionBy("i_category")
    return _item_revenue(Tables(spark, root)).withColumn("deviation", F.col("revenue") - F.avg("revenue").over(w))


def _daily(t: Tables) -> DataFrame:
    return (t.store_sales.filter(F.col("ss_store_sk").isNotNull() & F.col("ss_sold_date_sk").isNotNull())
            .groupBy("ss_store_sk", "ss_sold_date_sk").agg(F.sum("ss_net_paid").alias("paid")))


def window_running(spark: SparkSession, root: str) -> DataFrame:
    w = Window.partitionBy("ss_store_sk").orderBy("ss_sold_date_sk").rowsBetween(Window.unboundedPreceding, 0)
    return _daily(Tables(spark, root)).select("ss_store_sk", "ss_sold_date_sk", "paid",
                                              F.sum("paid").over(w).alias("running_paid"),
                                              F.max("paid").over(w).alias("running_max"))


def window_neighbors(spark: SparkSession, root: str) -> DataFrame:
    w = Window.partitionBy("ss_store_sk").orderBy("ss_sold_date_sk")
    return _daily(Tables(spark, root)).select("ss_store_sk", "ss_sold_date_sk", "paid",
                                              F.lag("paid").over(w).alias("prev_paid"),
                                              F.lead("paid").over(w).alias("next_paid"))


def window_rollup_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank among siblings at every rollup level."""
    t = Tables(spark, root)
    rolled = (t.store_sales.join(t.item, F.col("ss_item_sk") == F.col("i_item_sk"))
              .rollup("i_category", "i_class")
              .agg(F.sum("ss_net_paid").alias("paid"),
                   (F.grouping("i_category") + F.grouping("i_class")).alias("level"),
                   F.grouping("i_class").alias("g_class")))
    parent = F.when(F.col("g_class") == 0, F.col("i_category"))
    return rolled.withColumn("rank_within_parent",
                             F.rank().over(Window.partitionBy("level", parent).orderBy(F.desc("paid")))) \
        .drop("g_class")


# ---------------------------------------------------------------------------
# sorts, limits, set operations


def sort_multi_key(spark: SparkSession, root: str) -> DataFrame:
    """Mixed directions and an expression key."""
    return (Tables(spark, root).item.select("i_item_sk", "i_category", "i_current_price")
            .orderBy(F.asc_nulls_first("i_category"), F.desc_nulls_last("i_current_price"),
                     (F.col("i_item_sk") % 7).asc(), "i_item_sk"))


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """ORDER BY ... LIMIT k with a tie-breaker, so the k rows are fixed."""
    return (Tables(spark, root).store_sales.select("ss_ticket_number", "ss_item_sk", "ss_net_paid")
            .orderBy(F.desc_nulls_last("ss_net_paid"), "ss_ticket_number", "ss_item_sk").limit(10))


def top_k_per_group(spark: SparkSession, root: str) -> DataFrame:
    """At most k per group by rank, ties kept; the rank filter is applied
    map-side before the shuffle."""
    w = Window.partitionBy("i_category").orderBy(F.desc("revenue"))
    return _item_revenue(Tables(spark, root)).withColumn("rnk", F.rank().over(w)).filter(F.col("rnk") <= 3)


def _customers(t: Tables):
    s = t.store_sales.select(F.col("ss_customer_sk").alias("customer_sk"))
    w = t.web_sales.select(F.col("ws_bill_customer_sk").alias("customer_sk"))
    return s, w


def union_all(spark: SparkSession, root: str) -> DataFrame:
    s, w = _customers(Tables(spark, root))
    return s.unionByName(w)


def union_distinct(spark: SparkSession, root: str) -> DataFrame:
    s, w = _customers(Tables(spark, root))
    return s.unionByName(w).distinct()


def intersect_distinct(spark: SparkSession, root: str) -> DataFrame:
    s, w = _customers(Tables(spark, root))
    return s.intersect(w)


def except_distinct(spark: SparkSession, root: str) -> DataFrame:
    s, w = _customers(Tables(spark, root))
    return s.subtract(w)


# ---------------------------------------------------------------------------
# scalar functions


def fn_substring(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).item.select("i_item_sk", F.substring("i_item_id", 1, 5).alias("prefix"),
                                           F.substring("i_brand", 3, 4).alias("middle"))


def fn_concat_upper(spark: SparkSession, root: str) -> DataFrame:
    """``concat`` (a NULL makes the result NULL), ``concat_ws`` (NULLs
    skipped) and ``upper``."""
    return Tables(spark, root).item.select(
        "i_item_sk", F.concat("i_brand", F.lit("/"), "i_color").alias("joined"),
        F.concat_ws("/", "i_brand", "i_color").alias("joined_ws"), F.upper("i_category").alias("category"))


def fn_date_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).date_dim.filter(F.col("d_year") == 2000).select(
        "d_date", F.date_add("d_date", 30).alias("plus_30_days"), F.date_sub("d_date", 14).alias("minus_14_days"),
        F.add_months("d_date", 3).alias("plus_3_months"), F.add_months("d_date", -12).alias("minus_1_year"))


def fn_date_parts(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).lineitem.select(
        "l_orderkey", "l_linenumber", F.year("l_shipdate").alias("y"), F.month("l_shipdate").alias("m"),
        F.dayofmonth("l_shipdate").alias("d"))


def fn_math(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).store_sales.select(
        "ss_ticket_number", "ss_item_sk", F.round(F.col("ss_net_profit").cast("double") / 3, 2).alias("third"),
        F.abs("ss_net_profit").alias("magnitude"), F.pmod(F.col("ss_ticket_number"), F.lit(7)).alias("mod7"),
        F.try_divide(F.col("ss_net_profit"), F.col("ss_quantity")).alias("per_unit"))


def fn_cast(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).store_sales.select(
        "ss_ticket_number", "ss_item_sk", F.col("ss_quantity").cast("decimal(10,2)").alias("qty_dec"),
        F.col("ss_sales_price").cast("int").alias("price_int"),
        F.lit("2000-01-01").cast("date").alias("epoch_2000"))


def fn_coalesce(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).store_sales.select(
        "ss_ticket_number", "ss_item_sk", F.coalesce("ss_customer_sk", F.lit(-1)).alias("customer_sk"),
        F.coalesce("ss_sales_price", F.lit(0)).alias("sales_price"))


def fn_array(spark: SparkSession, root: str) -> DataFrame:
    """``split`` to an array and ``explode`` to rows."""
    return (Tables(spark, root).uservisits.select("sourceIP", F.posexplode(F.split("sourceIP", "\\.")).alias("pos", "octet")))


def fn_nested_access(spark: SparkSession, root: str) -> DataFrame:
    """Struct fields, map lookups and ``struct.*`` of nested run records."""
    runs = Tables(spark, root).run_records
    return runs.select("timestamp", "iteration", F.col("tags").getItem("runtype").alias("runtype"),
                       "configuration.*", F.element_at("results", 1).getField("name").alias("first_query"))
