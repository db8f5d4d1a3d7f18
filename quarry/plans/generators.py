"""Distributed data generators and planted labels.

Every value is a function of a seed, a column tag and the row number,
computed with ``xxhash64`` in generated code, so the rows do not depend on
how ``range`` is partitioned and any slice can be regenerated on its own.
Generators match distributions, not a particular random sequence.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_work_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

_MASK53 = (1 << 53) - 1


def uniform(seed: int, tag: str, *keys: Column) -> Column:
    """A uniform double in [0, 1) from a hash of seed, tag and keys."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *keys)
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53))


def uniform_int(seed: int, tag: str, lo: int, hi: int, *keys: Column) -> Column:
    """A uniform integer in [lo, hi]."""
    return (F.lit(lo) + F.floor(uniform(seed, tag, *keys) * (hi - lo + 1))).cast("bigint")


def gaussian(seed: int, tag: str, *keys: Column) -> Column:
    """A standard normal value (Box-Muller over two hashed uniforms)."""
    u1 = F.greatest(uniform(seed, tag + ":u1", *keys), F.lit(1e-300))
    u2 = uniform(seed, tag + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


# ---------------------------------------------------------------------------
# order schema

NATIONS = 25
REGIONS = ["AFRICA", "AMERICA", "ASIA", "EUROPE", "MIDDLE EAST"]
SEGMENTS = ["AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY"]
PRIORITIES = ["1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW"]
SHIP_MODES = ["REG AIR", "AIR", "RAIL", "SHIP", "TRUCK", "MAIL", "FOB"]
INSTRUCTIONS = ["DELIVER IN PERSON", "COLLECT COD", "NONE", "TAKE BACK RETURN"]
CONTAINERS = ["SM CASE", "SM BOX", "MED BAG", "MED BOX", "LG CASE", "LG BOX", "JUMBO PKG", "WRAP JAR"]
TYPES = ["STANDARD", "SMALL", "MEDIUM", "LARGE", "ECONOMY", "PROMO"]


def _pick(options: list[str], seed: int, tag: str, key: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]),
                        (uniform_int(seed, tag, 0, len(options) - 1, key) + 1).cast("int"))


def _money(seed: int, tag: str, lo: float, hi: float, key: Column) -> Column:
    return (F.lit(lo) + uniform(seed, tag, key) * (hi - lo)).cast("decimal(12,2)")


def order_tables(spark: SparkSession, scale: float, seed: int = 0) -> dict[str, DataFrame]:
    """The eight order-schema tables at ``scale`` (1.0 = 6 million lines)."""
    n_supp, n_cust, n_part = max(1, int(10_000 * scale)), max(1, int(150_000 * scale)), max(1, int(200_000 * scale))
    n_orders = max(1, int(1_500_000 * scale))
    start = F.lit("1992-01-01").cast("date")
    k = F.col("id")
    region = spark.range(len(REGIONS)).select(k.alias("r_regionkey"), F.element_at(
        F.array(*[F.lit(r) for r in REGIONS]), (k + 1).cast("int")).alias("r_name"),
        F.lit("").alias("r_comment"))
    nation = spark.range(NATIONS).select(k.alias("n_nationkey"), F.concat(F.lit("NATION_"), k.cast("string")).alias("n_name"),
                                         F.pmod(k, F.lit(len(REGIONS))).alias("n_regionkey"), F.lit("").alias("n_comment"))
    supplier = spark.range(1, n_supp + 1).select(
        k.alias("s_suppkey"), F.format_string("Supplier#%09d", k).alias("s_name"),
        F.concat(F.lit("addr-"), k.cast("string")).alias("s_address"),
        uniform_int(seed, "s_nation", 0, NATIONS - 1, k).alias("s_nationkey"),
        F.format_string("%02d-%03d-%03d-%04d", uniform_int(seed, "s_p1", 10, 34, k), uniform_int(seed, "s_p2", 100, 999, k),
                        uniform_int(seed, "s_p3", 100, 999, k), uniform_int(seed, "s_p4", 1000, 9999, k)).alias("s_phone"),
        _money(seed, "s_acctbal", -999.99, 9999.99, k).alias("s_acctbal"),
        F.when(uniform(seed, "s_complaint", k) < 0.001, F.lit("Customer Complaints noted"))
        .otherwise(F.lit("ok")).alias("s_comment"))
    customer = spark.range(1, n_cust + 1).select(
        k.alias("c_custkey"), F.format_string("Customer#%09d", k).alias("c_name"),
        F.concat(F.lit("addr-"), k.cast("string")).alias("c_address"),
        uniform_int(seed, "c_nation", 0, NATIONS - 1, k).alias("c_nationkey"),
        F.format_string("%02d-%03d-%03d-%04d", uniform_int(seed, "c_p1", 10, 34, k), uniform_int(seed, "c_p2", 100, 999, k),
                        uniform_int(seed, "c_p3", 100, 999, k), uniform_int(seed, "c_p4", 1000, 9999, k)).alias("c_phone"),
        _money(seed, "c_acctbal", -999.99, 9999.99, k).alias("c_acctbal"),
        _pick(SEGMENTS, seed, "c_segment", k).alias("c_mktsegment"), F.lit("").alias("c_comment"))
    part = spark.range(1, n_part + 1).select(
        k.alias("p_partkey"), F.concat(F.lit("part "), k.cast("string")).alias("p_name"),
        F.concat(F.lit("Manufacturer#"), uniform_int(seed, "p_mfgr", 1, 5, k).cast("string")).alias("p_mfgr"),
        F.concat(F.lit("Brand#"), uniform_int(seed, "p_brand", 11, 55, k).cast("string")).alias("p_brand"),
        _pick(TYPES, seed, "p_type", k).alias("p_type"), uniform_int(seed, "p_size", 1, 50, k).cast("int").alias("p_size"),
        _pick(CONTAINERS, seed, "p_container", k).alias("p_container"),
        (F.lit(900) + F.pmod(k, F.lit(1000)) / 10 + F.lit(100) * F.pmod(k, F.lit(1000))).cast("decimal(12,2)").alias("p_retailprice"),
        F.lit("").alias("p_comment"))
    partsupp = part.select(F.col("p_partkey").alias("ps_partkey"), F.explode(F.sequence(F.lit(0), F.lit(3))).alias("j")).select(
        "ps_partkey", (F.pmod(F.col("ps_partkey") + F.col("j") * F.lit(max(1, n_supp // 4)), F.lit(n_supp)) + 1).alias("ps_suppkey"),
        uniform_int(seed, "ps_qty", 1, 9999, F.col("ps_partkey"), F.col("j")).cast("int").alias("ps_availqty"),
        (F.lit(1.0) + uniform(seed, "ps_cost", F.col("ps_partkey"), F.col("j")) * 999).cast("decimal(12,2)").alias("ps_supplycost"),
        F.lit("").alias("ps_comment"))
    orders = spark.range(1, n_orders + 1).select(
        k.alias("o_orderkey"), uniform_int(seed, "o_cust", 1, n_cust, k).alias("o_custkey"),
        F.date_add(start, uniform_int(seed, "o_date", 0, 2405, k).cast("int")).alias("o_orderdate"),
        _pick(PRIORITIES, seed, "o_prio", k).alias("o_orderpriority"),
        F.format_string("Clerk#%09d", uniform_int(seed, "o_clerk", 1, max(1, int(1000 * scale)), k)).alias("o_clerk"),
        F.lit(0).alias("o_shippriority"),
        F.when(uniform(seed, "o_special", k) < 0.01, F.lit("special requests")).otherwise(F.lit("")).alias("o_comment"))
    lines = orders.select("o_orderkey", "o_orderdate", F.explode(F.sequence(F.lit(1), uniform_int(
        seed, "o_lines", 1, 7, F.col("o_orderkey")).cast("int"))).alias("l_linenumber"))
    key2 = (F.col("o_orderkey"), F.col("l_linenumber"))
    ship = F.date_add("o_orderdate", uniform_int(seed, "l_ship", 1, 121, *key2).cast("int"))
    lineitem = lines.select(
        F.col("o_orderkey").alias("l_orderkey"), uniform_int(seed, "l_part", 1, n_part, *key2).alias("l_partkey"),
        uniform_int(seed, "l_supp", 1, n_supp, *key2).alias("l_suppkey"), F.col("l_linenumber").cast("int"),
        uniform_int(seed, "l_qty", 1, 50, *key2).cast("decimal(12,2)").alias("l_quantity"),
        (F.lit(900.0) + uniform(seed, "l_price", *key2) * 104000).cast("decimal(12,2)").alias("l_extendedprice"),
        (uniform_int(seed, "l_disc", 0, 10, *key2) / 100).cast("decimal(12,2)").alias("l_discount"),
        (uniform_int(seed, "l_tax", 0, 8, *key2) / 100).cast("decimal(12,2)").alias("l_tax"),
        F.when(ship <= F.lit("1995-06-17").cast("date"), _pick(["R", "A"], seed, "l_rf", F.col("o_orderkey")))
        .otherwise(F.lit("N")).alias("l_returnflag"),
        F.when(ship > F.lit("1995-06-17").cast("date"), F.lit("O")).otherwise(F.lit("F")).alias("l_linestatus"),
        ship.alias("l_shipdate"),
        F.date_add("o_orderdate", uniform_int(seed, "l_commit", 30, 90, *key2).cast("int")).alias("l_commitdate"),
        F.date_add(ship, uniform_int(seed, "l_receipt", 1, 30, *key2).cast("int")).alias("l_receiptdate"),
        _pick(INSTRUCTIONS, seed, "l_instr", F.col("l_linenumber")).alias("l_shipinstruct"),
        _pick(SHIP_MODES, seed, "l_mode", F.col("o_orderkey")).alias("l_shipmode"), F.lit("").alias("l_comment"))
    totals = lineitem.groupBy(F.col("l_orderkey").alias("t_key")).agg(
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax"))).cast("decimal(12,2)").alias("o_totalprice"),
        F.when(F.min("l_linestatus") == F.max("l_linestatus"), F.min("l_linestatus")).otherwise(F.lit("P")).alias("o_orderstatus"))
    orders = (orders.join(totals, F.col("o_orderkey") == F.col("t_key")).select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority", "o_clerk",
        "o_shippriority", "o_comment"))
    return {"region": region, "nation": nation, "supplier": supplier, "customer": customer, "part": part,
            "partsupp": partsupp, "orders": orders, "lineitem": lineitem}


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as Parquet and report the rows stored per table."""
    spark = next(iter(tables.values())).sparkSession
    counts = None
    for name, df in tables.items():
        write_table(df, f"{out_dir}/{name}")
        one = spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def run_gen_order_tables(spark: SparkSession, root: str) -> DataFrame:
    """Generate the order tables at the scale of the given line items."""
    scale = read_table(spark, root, "lineitem").count() / 6_000_000
    return write_tables(order_tables(spark, scale), new_work_dir(spark, "order-tables"))


# ---------------------------------------------------------------------------
# model datasets


def features(spark: SparkSession, rows: int, num_features: int, arity: int = 0, seed: int = 0) -> DataFrame:
    """Feature rows: arity 0 gives uniform values in [-1, 1); arity k gives
    integers 0..k-1 (categorical)."""
    ids = spark.range(rows)
    if arity:
        vals = F.transform(F.sequence(F.lit(0), F.lit(num_features - 1)),
                           lambda j: F.floor(uniform(seed, "feature", F.col("id"), j) * arity).cast("double"))
    else:
        vals = F.transform(F.sequence(F.lit(0), F.lit(num_features - 1)),
                           lambda j: uniform(seed, "feature", F.col("id"), j) * 2 - 1)
    return ids.select(F.col("id").alias("row_id"), vals.alias("features"))


def gaussian_mixture_rows(spark: SparkSession, rows: int, centers: int, num_features: int, seed: int = 0) -> DataFrame:
    """Points around weighted random centres with unit Gaussian noise; the
    centres (``centers`` x ``num_features`` numbers) are literals."""
    rng = random.Random(seed)
    weights = [rng.random() for _ in range(centers)]
    total = sum(weights)
    cum = [sum(weights[: i + 1]) / total for i in range(centers)]
    means = [[rng.gauss(0, 10) for _ in range(num_features)] for _ in range(centers)]
    u = uniform(seed, "component", F.col("id"))
    comp = F.lit(0)
    for i, c in enumerate(cum[:-1]):
        comp = F.when(u >= c, F.lit(i + 1)).otherwise(comp)
    table = F.array(*[F.array(*[F.lit(v) for v in m]) for m in means])
    vals = F.transform(F.sequence(F.lit(0), F.lit(num_features - 1)),
                       lambda j: F.element_at(F.element_at(table, comp + 1), j + 1) + gaussian(seed, "noise", F.col("id"), j))
    return spark.range(rows).select(F.col("id").alias("row_id"), comp.alias("component"), vals.alias("features"))


def ratings(spark: SparkSession, users: int, products: int, rows: int, implicit: bool = False, seed: int = 0) -> DataFrame:
    """Distinct (user, product) pairs with a rating in [0, 5), or 0/1 when
    ``implicit``; repeated pairs collapse to one."""
    k = F.col("id")
    raw = spark.range(rows).select(uniform_int(seed, "user", 0, users - 1, k).alias("user"),
                                   uniform_int(seed, "product", 0, products - 1, k).alias("product"))
    pairs = raw.distinct()
    score = uniform(seed, "rating", F.col("user"), F.col("product")) * 5
    rating = F.when(score >= 2.5, 1.0).otherwise(0.0) if implicit else score
    return pairs.select("user", "product", rating.cast("float").alias("rating"))


def categories(spark: SparkSession, rows: int, distinct: int, seed: int = 0) -> DataFrame:
    """Uniform string labels ``cat_0`` .. ``cat_{distinct-1}``."""
    return spark.range(rows).select(F.col("id").alias("row_id"), F.concat(
        F.lit("cat_"), uniform_int(seed, "category", 0, distinct - 1, F.col("id")).cast("string")).alias("category"))


def documents(spark: SparkSession, rows: int, vocab: int, avg_length: int, seed: int = 0) -> DataFrame:
    """Documents of about ``avg_length`` uniform words (a Poisson length,
    here by its normal approximation), words as their numbers."""
    k = F.col("id")
    length = F.greatest(F.lit(1), F.round(F.lit(float(avg_length)) + gaussian(seed, "length", k) * math.sqrt(avg_length)))
    words = F.transform(F.sequence(F.lit(1), length.cast("int")),
                        lambda j: uniform_int(seed, "word", 0, vocab - 1, k, j).cast("string"))
    return spark.range(rows).select(k.alias("doc_id"), F.array_join(words, " ").alias("text"))


def baskets(spark: SparkSession, rows: int, items: int, avg_size: int, seed: int = 0) -> DataFrame:
    """Item sets of distinct items; one row in ten also holds the planted
    pair {0, 1} and one in twenty the triple {2, 3, 4}, so rules exist."""
    k = F.col("id")
    size = F.greatest(F.lit(1), F.round(F.lit(float(avg_size)) + gaussian(seed, "size", k)))
    base = F.array_distinct(F.transform(F.sequence(F.lit(1), size.cast("int")),
                                        lambda j: uniform_int(seed, "item", 5, items - 1, k, j)))
    planted = F.when(F.pmod(k, F.lit(10)) == 0, F.array(F.lit(0).cast("bigint"), F.lit(1).cast("bigint"))) \
        .otherwise(F.array().cast("array<bigint>"))
    triple = F.when(F.pmod(k, F.lit(20)) == 0, F.array(*[F.lit(i).cast("bigint") for i in (2, 3, 4)])) \
        .otherwise(F.array().cast("array<bigint>"))
    return spark.range(rows).select(k.alias("basket_id"), F.array_union(F.array_union(base, planted), triple).alias("items"))


def term_counts(spark: SparkSession, rows: int, vocab: int, doc_length: int, seed: int = 0) -> DataFrame:
    """Count vectors over ``vocab`` terms that sum to ``doc_length``."""
    from pyspark.ml.feature import CountVectorizerModel
    words = F.transform(F.sequence(F.lit(1), F.lit(doc_length)),
                        lambda j: uniform_int(seed, "term", 0, vocab - 1, F.col("id"), j).cast("string"))
    docs = spark.range(rows).select(F.col("id").alias("doc_id"), words.alias("terms"))
    cv = CountVectorizerModel.from_vocabulary([str(i) for i in range(vocab)], inputCol="terms", outputCol="features")
    return cv.transform(docs).select("doc_id", "features")


def run_gen_ml_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Generate every model dataset with row counts tied to the given
    embeddings and documents, write them, and report rows per dataset."""
    n = read_table(spark, root, "embeddings").count()
    m = read_table(spark, root, "documents").count()
    sets = {
        "features": features(spark, n, 20),
        "categorical_features": features(spark, n, 10, arity=4),
        "gaussian_mixture": gaussian_mixture_rows(spark, n, 5, 10),
        "ratings": ratings(spark, max(10, n // 10), max(10, n // 20), 20 * n),
        "categories": categories(spark, n, 32),
        "documents": documents(spark, m, 1000, 50),
        "baskets": baskets(spark, m, 200, 6),
        "term_counts": term_counts(spark, m, 500, 40),
    }
    return write_tables(sets, new_work_dir(spark, "ml-datasets"))


# ---------------------------------------------------------------------------
# planted labels


def random_tree(depth: int, num_features: int, arity: int = 0, label_classes: int = 2, seed: int = 0):
    """A random full tree: (feature, threshold, left, right) nodes down to
    ``depth``, leaves holding a label; no feature repeats on a path."""
    rng = random.Random(seed)

    def build(level: int, used: frozenset):
        if level == depth or len(used) == num_features:
            return rng.randrange(label_classes)
        f = rng.choice([j for j in range(num_features) if j not in used])
        threshold = rng.randrange(1, arity) if arity > 1 else rng.uniform(-1, 1)
        return (f, threshold, build(level + 1, used | {f}), build(level + 1, used | {f}))
    return build(0, frozenset())


def tree_label(tree, features_col: Column) -> Column:
    """The tree as nested ``when`` expressions over an array column."""
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    f, threshold, left, right = tree
    return F.when(F.element_at(features_col, f + 1) < F.lit(threshold), tree_label(left, features_col)) \
        .otherwise(tree_label(right, features_col))


def label_tree(rows: DataFrame, depth: int = 5, arity: int = 0, seed: int = 0) -> DataFrame:
    """Label feature rows with a random full decision tree of ``depth``."""
    num_features = len(rows.select("features").first()["features"])
    tree = random_tree(depth, num_features, arity, seed=seed)
    return rows.withColumn("label", tree_label(tree, F.col("features")))


def label_multinomial(counts: DataFrame, classes: int, vocab: int, seed: int = 0) -> DataFrame:
    """Label count vectors with random class priors where class i puts
    weight 0.7 on feature i (the rest spread evenly): the most likely
    class under a multinomial model, smaller class on ties."""
    from pyspark.ml.functions import vector_to_array
    rng = random.Random(seed)
    priors = [rng.random() for _ in range(classes)]
    total = sum(priors)
    log_prior = [math.log(p / total) for p in priors]
    rest = math.log(0.3 / (vocab - 1))
    arr = vector_to_array(F.col("features"))
    base = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * rest)
    scores = F.array(*[F.lit(log_prior[i]) + base + F.element_at(arr, i + 1) * F.lit(math.log(0.7) - rest)
                       for i in range(classes)])
    best = F.array_max(scores)
    return counts.withColumn("label", (F.array_position(scores, best) - 1).cast("double"))


def run_label_tree(spark: SparkSession, root: str) -> DataFrame:
    n = read_table(spark, root, "embeddings").count()
    return label_tree(features(spark, n, 10, arity=0), depth=5)


def run_label_multinomial(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, "documents").count()
    return label_multinomial(term_counts(spark, m, 50, 40), classes=5, vocab=50)


def _timed(fn):
    import time
    start = time.perf_counter()
    value = fn()
    return value, (time.perf_counter() - start) * 1000.0


def generated_suite(spark: SparkSession, rows: int, seed: int = 0) -> DataFrame:
    """Run model workloads over generated data with planted structure and
    report, per workload, training and scoring times and the training and
    held-out scores (weighted F1, RMSE or itemset count). Rows with an id
    divisible by 5 are held out."""
    from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, NaiveBayes
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.fpm import FPGrowth
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.recommendation import ALS

    from quarry.plans.ml import rmse, weighted_f1

    def split(df, key):
        test = F.pmod(F.col(key), F.lit(5)) == 0
        return df.filter(~test), df.filter(test)

    out = []

    def classify(name, estimator, data, key):
        train, test = split(data, key)
        model, fit_ms = _timed(lambda: estimator.fit(train))
        test_score, score_ms = _timed(lambda: weighted_f1(model.transform(test)).first()[0])
        out.append((name, fit_ms, score_ms, weighted_f1(model.transform(train)).first()[0], test_score))

    linear = features(spark, rows, 20, seed=seed)
    weights = [((37 * j) % 201 - 100) / 100 for j in range(20)]
    margin = F.aggregate(F.zip_with("features", F.array(*[F.lit(w) for w in weights]), lambda a, b: a * b),
                         F.lit(0.0), lambda acc, v: acc + v)
    classify("logistic", LogisticRegression(maxIter=100, regParam=0.01),
             linear.select("row_id", array_to_vector("features").alias("features"),
                           F.when(margin > 0, 1.0).otherwise(0.0).alias("label")), "row_id")
    tree_rows = label_tree(features(spark, rows, 10, seed=seed + 1), depth=4, seed=seed)
    classify("decision_tree", DecisionTreeClassifier(maxDepth=5, seed=seed),
             tree_rows.select("row_id", array_to_vector("features").alias("features"), "label"), "row_id")
    counts = label_multinomial(term_counts(spark, rows, 50, 40, seed=seed), classes=5, vocab=50, seed=seed)
    classify("bayes", NaiveBayes(smoothing=1.0), counts, "doc_id")

    mixture = gaussian_mixture_rows(spark, rows, 5, 10, seed=seed).select(
        "row_id", array_to_vector("features").alias("features"))
    train, test = split(mixture, "row_id")
    km, fit_ms = _timed(lambda: KMeans(k=5, seed=seed).fit(train))
    cost, score_ms = _timed(lambda: km.summary.trainingCost)
    out.append(("kmeans", fit_ms, score_ms, float(cost), None))

    r = ratings(spark, max(10, rows // 10), max(10, rows // 20), 20 * rows, seed=seed).withColumn(
        "k", F.col("user") * 31 + F.col("product"))
    train, test = split(r, "k")
    als, fit_ms = _timed(lambda: ALS(rank=10, maxIter=10, regParam=0.1, seed=seed, userCol="user", itemCol="product",
                                     ratingCol="rating", coldStartStrategy="drop").fit(train))
    test_rmse, score_ms = _timed(lambda: rmse(als.transform(test), "rating").first()[0])
    out.append(("als", fit_ms, score_ms, rmse(als.transform(train), "rating").first()[0], test_rmse))

    b = baskets(spark, rows, 200, 6, seed=seed)
    fp, fit_ms = _timed(lambda: FPGrowth(itemsCol="items", minSupport=0.04).fit(b))
    n_sets, score_ms = _timed(lambda: fp.freqItemsets.count())
    out.append(("frequent_itemsets", fit_ms, score_ms, float(n_sets), None))
    return spark.createDataFrame(out, "workload string, train_ms double, test_ms double, "
                                      "training_score double, test_score double")


def run_generated_suite(spark: SparkSession, root: str) -> DataFrame:
    """The model suite at a size tied to the given embeddings."""
    return generated_suite(spark, read_table(spark, root, "embeddings").count())


# ---------------------------------------------------------------------------
# retail star

_DAY0 = 2450815  # Julian day number of 1998-01-01, the first sale day


def _dim(spark: SparkSession, n: int, key: str, seed: int, cols: dict) -> DataFrame:
    k = F.col("id")
    return spark.range(1, n + 1).select(k.alias(key), *[fn(k).alias(name) for name, fn in cols.items()])


def retail_tables(spark: SparkSession, scale: float, seed: int = 0) -> dict[str, DataFrame]:
    """The 24 retail tables at ``scale`` (1.0 is about 2.9 million store
    lines), with the key, measure and attribute columns the reports use.
    Facts carry day keys over 1998-2002 and are meant to be written
    partitioned by them."""
    n_item, n_cust, n_addr = max(10, int(18_000 * scale)), max(10, int(100_000 * scale)), max(10, int(50_000 * scale))
    n_store, n_wh, n_site, n_page, n_cc, n_cp, n_promo = 12, 5, 30, 60, 6, 100, max(5, int(300 * scale))
    days = 5 * 365
    u = lambda tag, lo, hi: (lambda k: uniform_int(seed, tag, lo, hi, k))
    pick = lambda opts, tag: (lambda k: _pick(opts, seed, tag, k))
    date_dim = spark.range(_DAY0 - 365, _DAY0 + 7 * 365).select(F.col("id").alias("d_date_sk")).select(
        "d_date_sk", F.date_add(F.lit("1970-01-01").cast("date"), (F.col("d_date_sk") - 2440588).cast("int")).alias("d_date")
    ).select("d_date_sk", "d_date", F.year("d_date").alias("d_year"), F.month("d_date").alias("d_moy"),
             F.dayofmonth("d_date").alias("d_dom"), F.quarter("d_date").alias("d_qoy"),
             ((F.year("d_date") - 1900) * 12 + F.month("d_date") - 1).alias("d_month_seq"),
             F.floor((F.col("d_date_sk") - 2415021) / 7).cast("int").alias("d_week_seq"),
             F.date_format("d_date", "EEEE").alias("d_day_name"))
    time_dim = spark.range(86400).select(F.col("id").alias("t_time_sk"), (F.col("id") / 3600).cast("int").alias("t_hour"),
                                         (F.pmod(F.col("id"), F.lit(3600)) / 60).cast("int").alias("t_minute"))
    dims = {
        "date_dim": date_dim, "time_dim": time_dim,
        "item": _dim(spark, n_item, "i_item_sk", seed, {
            "i_item_id": lambda k: F.format_string("ITEM%012d", k), "i_brand_id": u("i_brand", 1, 1000),
            "i_category": pick(["Books", "Home", "Sports", "Music", "Women", "Men", "Jewelry", "Electronics"], "i_cat"),
            "i_class_id": u("i_class", 1, 16), "i_manufact_id": u("i_mf", 1, 1000), "i_manager_id": u("i_mgr", 1, 100),
            "i_current_price": lambda k: _money(seed, "i_price", 0.5, 99.99, k)}),
        "store": _dim(spark, n_store, "s_store_sk", seed, {
            "s_store_id": lambda k: F.format_string("STORE%08d", F.floor((k + 1) / 2)), "s_store_name": pick(["ese", "able", "ought", "bar"], "s_name"),
            "s_state": pick(["TN", "WA", "OH", "MI"], "s_state"), "s_gmt_offset": lambda k: F.lit(-5).cast("decimal(5,2)")}),
        "customer": _dim(spark, n_cust, "c_customer_sk", seed, {
            "c_customer_id": lambda k: F.format_string("CUST%012d", k), "c_current_addr_sk": u("c_addr", 1, n_addr),
            "c_current_cdemo_sk": u("c_cdemo", 1, 1920), "c_current_hdemo_sk": u("c_hdemo", 1, 7200),
            "c_birth_year": u("c_by", 1924, 1992)}),
        "customer_address": _dim(spark, n_addr, "ca_address_sk", seed, {
            "ca_state": pick(["TN", "WA", "OH", "MI", "GA", "TX"], "ca_state"), "ca_zip": lambda k: F.format_string("%05d", uniform_int(seed, "ca_zip", 10000, 99999, k)),
            "ca_gmt_offset": lambda k: F.lit(-5).cast("decimal(5,2)")}),
        "customer_demographics": _dim(spark, 1920, "cd_demo_sk", seed, {
            "cd_gender": pick(["M", "F"], "cd_g"), "cd_marital_status": pick(["M", "S", "D", "W", "U"], "cd_m"),
            "cd_education_status": pick(["Primary", "Secondary", "College", "Advanced Degree"], "cd_e"),
            "cd_dep_count": u("cd_dep", 0, 6)}),
        "household_demographics": _dim(spark, 7200, "hd_demo_sk", seed, {
            "hd_income_band_sk": u("hd_ib", 1, 20), "hd_dep_count": u("hd_dep", 0, 9), "hd_vehicle_count": u("hd_veh", -1, 4)}),
        "income_band": _dim(spark, 20, "ib_income_band_sk", seed, {
            "ib_lower_bound": lambda k: (k - 1) * 10000, "ib_upper_bound": lambda k: k * 10000}),
        "promotion": _dim(spark, n_promo, "p_promo_sk", seed, {
            "p_channel_email": pick(["Y", "N"], "p_em"), "p_channel_tv": pick(["Y", "N"], "p_tv")}),
        "reason": _dim(spark, 35, "r_reason_sk", seed, {"r_reason_desc": lambda k: F.concat(F.lit("reason "), k.cast("string"))}),
        "ship_mode": _dim(spark, 20, "sm_ship_mode_sk", seed, {"sm_type": pick(["EXPRESS", "LIBRARY", "OVERNIGHT", "REGULAR"], "sm_t")}),
        "warehouse": _dim(spark, n_wh, "w_warehouse_sk", seed, {"w_warehouse_name": lambda k: F.concat(F.lit("warehouse "), k.cast("string")),
                                                               "w_warehouse_sq_ft": u("w_sq", 50000, 1000000)}),
        "web_site": _dim(spark, n_site, "web_site_sk", seed, {"web_site_id": lambda k: F.format_string("SITE%08d", k),
                                                               "web_company_name": pick(["pri", "able", "ought"], "web_co")}),
        "web_page": _dim(spark, n_page, "wp_web_page_sk", seed, {"wp_char_count": u("wp_cc", 100, 8000)}),
        "call_center": _dim(spark, n_cc, "cc_call_center_sk", seed, {"cc_name": lambda k: F.concat(F.lit("center "), k.cast("string")),
                                                                     "cc_county": pick(["Williamson County", "Ziebach County"], "cc_c")}),
        "catalog_page": _dim(spark, n_cp, "cp_catalog_page_sk", seed, {"cp_catalog_page_id": lambda k: F.format_string("PAGE%08d", k)}),
    }

    def sales(prefix: str, n_orders: int, outlet: tuple[str, int]):
        k = F.col("id")
        orders = spark.range(1, n_orders + 1).select(
            k.alias("order"), uniform_int(seed, prefix + "day", _DAY0, _DAY0 + days - 1, k).alias("day"),
            uniform_int(seed, prefix + "cust", 1, n_cust, k).alias("cust"), uniform_int(seed, prefix + "out", 1, outlet[1], k).alias("outlet"))
        lines = orders.select("*", F.explode(F.sequence(F.lit(1), uniform_int(seed, prefix + "n", 1, 12, F.col("order")).cast("int"))).alias("line"))
        key = (F.col("order"), F.col("line"))
        qty = uniform_int(seed, prefix + "qty", 1, 100, *key).cast("int")
        price = (F.lit(1.0) + uniform(seed, prefix + "price", *key) * 99).cast("decimal(7,2)")
        paid = (price * qty * (F.lit(1.0) - uniform(seed, prefix + "disc", *key) * 0.3)).cast("decimal(7,2)")
        return lines.select(
            F.col("day").alias(f"{prefix}_sold_date_sk"), uniform_int(seed, prefix + "time", 0, 86399, *key).alias(f"{prefix}_sold_time_sk"),
            uniform_int(seed, prefix + "item", 1, n_item, *key).alias(f"{prefix}_item_sk"), F.col("cust").alias(f"{prefix}_customer_sk"),
            F.col("outlet").alias(f"{prefix}_{outlet[0]}_sk"), uniform_int(seed, prefix + "promo", 1, n_promo, *key).alias(f"{prefix}_promo_sk"),
            F.col("order").alias(f"{prefix}_order_number"), qty.alias(f"{prefix}_quantity"), price.alias(f"{prefix}_sales_price"),
            (price * qty).cast("decimal(7,2)").alias(f"{prefix}_ext_sales_price"), paid.alias(f"{prefix}_net_paid"),
            (paid - price * qty * 0.6).cast("decimal(7,2)").alias(f"{prefix}_net_profit"))

    def returns(fact: DataFrame, prefix: str, rprefix: str):
        key = (F.col(f"{prefix}_order_number"), F.col(f"{prefix}_item_sk"))
        chosen = fact.filter(uniform(seed, rprefix + "ret", *key) < 0.1)
        return chosen.select(
            (F.col(f"{prefix}_sold_date_sk") + uniform_int(seed, rprefix + "delay", 1, 150, *key)).alias(f"{rprefix}_returned_date_sk"),
            F.col(f"{prefix}_item_sk").alias(f"{rprefix}_item_sk"), F.col(f"{prefix}_customer_sk").alias(f"{rprefix}_customer_sk"),
            F.col(f"{prefix}_order_number").alias(f"{rprefix}_order_number"),
            uniform_int(seed, rprefix + "reason", 1, 35, *key).alias(f"{rprefix}_reason_sk"),
            F.greatest(F.lit(1), (F.col(f"{prefix}_quantity") / 2).cast("int")).alias(f"{rprefix}_return_quantity"),
            (F.col(f"{prefix}_net_paid") / 2).cast("decimal(7,2)").alias(f"{rprefix}_return_amt"),
            (F.col(f"{prefix}_net_paid") / 10).cast("decimal(7,2)").alias(f"{rprefix}_net_loss"))

    n_tickets = max(10, int(240_000 * scale))
    store_sales = sales("ss", n_tickets, ("store", n_store))
    catalog_sales = sales("cs", max(10, n_tickets // 2), ("call_center", n_cc))
    web_sales = sales("ws", max(10, n_tickets // 4), ("web_site", n_site))
    stocked = max(1, n_item // 2)
    weeks = days // 7
    inventory = spark.range(0, weeks * n_wh * stocked).select(
        (F.lit(_DAY0) + (F.col("id") / (n_wh * stocked)).cast("bigint") * 7).alias("inv_date_sk"),
        (F.pmod(F.col("id"), F.lit(stocked)) + 1).alias("inv_item_sk"),
        (F.pmod((F.col("id") / stocked).cast("bigint"), F.lit(n_wh)) + 1).alias("inv_warehouse_sk"),
        uniform_int(seed, "inv_qty", 0, 1000, F.col("id")).cast("int").alias("inv_quantity_on_hand"))
    facts = {
        "store_sales": store_sales, "store_returns": returns(store_sales, "ss", "sr"),
        "catalog_sales": catalog_sales, "catalog_returns": returns(catalog_sales, "cs", "cr"),
        "web_sales": web_sales, "web_returns": returns(web_sales, "ws", "wr"), "inventory": inventory,
    }
    return {**dims, **facts}


FACT_PARTITION = {"store_sales": "ss_sold_date_sk", "store_returns": "sr_returned_date_sk",
                  "catalog_sales": "cs_sold_date_sk", "catalog_returns": "cr_returned_date_sk",
                  "web_sales": "ws_sold_date_sk", "web_returns": "wr_returned_date_sk", "inventory": "inv_date_sk"}


def write_retail_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write dimensions whole and facts partitioned by their day key, then
    report the rows stored per table."""
    from quarry.sources.sinks import write_partitioned
    spark = next(iter(tables.values())).sparkSession
    counts = None
    for name, df in tables.items():
        if name in FACT_PARTITION:
            write_partitioned(df, f"{out_dir}/{name}", [FACT_PARTITION[name]])
        else:
            write_table(df, f"{out_dir}/{name}")
        one = spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def run_gen_retail_tables(spark: SparkSession, root: str) -> DataFrame:
    """Generate the retail star at the scale of the given store sales."""
    scale = read_table(spark, root, "store_sales").count() / 2_880_000
    return write_retail_tables(retail_tables(spark, scale), new_work_dir(spark, "retail-tables"))
