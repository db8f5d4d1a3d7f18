"""Feature engineering and model training with ``pyspark.ml``.

Each workload takes a DataFrame, builds features with MLlib transformers or
built-in column expressions, fits or applies a ``pyspark.ml`` stage, and
returns rows of predictions or features. Splits are by a key modulo 5, so
they are reproducible and independent of partitioning. Scores are computed
as DataFrame aggregations, so they stay lazy and distributed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pyspark import StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import (
    BucketedRandomProjectionLSH, Bucketizer, CountVectorizerModel, HashingTF, OneHotEncoder,
    StringIndexer, VectorAssembler, VectorSlicer,
)
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import (
    DecisionTreeRegressor, GeneralizedLinearRegression, LinearRegression, RandomForestRegressor,
)
from pyspark.ml.stat import Summarizer
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import lower_ascii_split
from quarry.operators.neighbours import closest_in_buckets
from quarry.operators.word_vectors import learn_vectors
from quarry.plans.keyvalue import with_global_position
from quarry.session import new_work_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import Tables, read_table

SEED = 42
HASHED_FEATURES = 262144

# ---------------------------------------------------------------------------
# splits and scores


def holdout(df: DataFrame, key: str, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """(train, test): rows whose ``key`` is a multiple of ``modulus`` are held out."""
    test = F.pmod(F.col(key), F.lit(modulus)) == 0
    return df.filter(~test), df.filter(test)


def weighted_f1(predictions: DataFrame, label: str = "label", prediction: str = "prediction",
                by: list[str] | None = None) -> DataFrame:
    """Label-frequency weighted F1 over the true labels (one row, or one per
    ``by`` group); NULL for empty input, and precision is 0 for a label that
    is never predicted. Computed from (label, prediction) counts only."""
    by = by or []
    pairs = predictions.select(*by, F.col(label).cast("double").alias("y"), F.col(prediction).cast("double").alias("p"))
    actual = pairs.groupBy(*by, F.col("y").alias("l")).agg(F.count(F.lit(1)).alias("n_true"))
    predicted = pairs.groupBy(*by, F.col("p").alias("l")).agg(F.count(F.lit(1)).alias("n_pred"))
    hits = (pairs.filter(F.col("y") == F.col("p")).groupBy(*by, F.col("y").alias("l"))
            .agg(F.count(F.lit(1)).alias("tp")))
    per_label = (actual.join(predicted, by + ["l"], "left").join(hits, by + ["l"], "left")
                 .select(*by, "n_true", F.coalesce("n_pred", F.lit(0)).alias("n_pred"),
                         F.coalesce("tp", F.lit(0)).alias("tp")))
    precision = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(F.lit(0.0))
    recall = F.col("tp") / F.col("n_true")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    score = (F.sum(F.col("n_true") * f1) / F.sum("n_true")).alias("weighted_f1")
    return per_label.groupBy(*by).agg(score) if by else per_label.agg(score)


def rmse(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: root mean squared error over rows where both are non-NULL."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


# ---------------------------------------------------------------------------
# features


def tokenize(documents: DataFrame) -> DataFrame:
    """Lower-cased text split on single ASCII white-space characters; empty
    tokens from repeated or leading separators are kept."""
    return documents.select("doc_id", lower_ascii_split(F.col("text")).alias("tokens"))


def hashed_term_counts(tokens: DataFrame, num_features: int = HASHED_FEATURES) -> DataFrame:
    """MurmurHash3 (seed 42) term counts of each token list, as a sparse
    vector of ``num_features``; collisions add up. A document without tokens
    has an empty vector."""
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    return tf.transform(tokens.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))).select("doc_id", "features")


def word_vectors(tokens: DataFrame, vector_size: int = 100, min_count: int = 5, window: int = 5,
                 seed: int = SEED, partitions: int | None = None) -> DataFrame:
    """Skip-gram vectors of non-empty tokens, trained in groups of documents: as
    many as their size asks for unless ``partitions`` says otherwise. Each document
    is the mean of the vectors of its in-vocabulary tokens (zeros when it has none)."""
    words = tokens.select("doc_id", F.filter(F.coalesce("tokens", F.array().cast("array<string>")),
                                             lambda t: t != "").alias("words"))
    documents, _ = learn_vectors(words, "doc_id", "words", vector_size, min_count, window, seed, partitions)
    return documents.select("doc_id", array_to_vector("vector").alias("vector"))


def index_categories(item: DataFrame) -> DataFrame:
    """Category index by descending frequency (ties by ascending name),
    NULL or unseen categories skipped."""
    indexer = StringIndexer(inputCol="i_category", outputCol="category_index", handleInvalid="skip",
                            stringOrderType="frequencyDesc")
    rows = item.select("i_item_sk", "i_category")
    return indexer.fit(rows).transform(rows).select("i_item_sk", "i_category", "category_index")


def one_hot_categories(indexed: DataFrame) -> DataFrame:
    """Indicator vectors of the category index, the last category dropped."""
    encoder = OneHotEncoder(inputCols=["category_index"], outputCols=["category_vec"], dropLast=True)
    return encoder.fit(indexed).transform(indexed).select("i_item_sk", "category_index", "category_vec")


def bucketize_net_paid(store_sales: DataFrame, splits=None) -> DataFrame:
    """Bucket of each line's net payment for split points open at both ends."""
    splits = splits or [float("-inf"), 0.0, 100.0, 1000.0, 10000.0, float("inf")]
    rows = store_sales.select("ss_ticket_number", "ss_item_sk", "ss_net_paid",
                              F.col("ss_net_paid").cast("double").alias("_paid"))
    b = Bucketizer(splits=splits, inputCol="_paid", outputCol="bucket", handleInvalid="skip")
    return b.transform(rows.filter(F.col("_paid").isNotNull())).drop("_paid")


ITEM_FEATURES = ["i_current_price", "i_wholesale_cost", "i_class_id", "i_category_id", "i_manager_id"]


def assemble_item_features(item: DataFrame, columns=None) -> DataFrame:
    """Numeric item columns joined end to end into one vector; rows with a
    NULL among them are skipped."""
    columns = columns or ITEM_FEATURES
    rows = item.select("i_item_sk", *[F.col(c).cast("double").alias(c) for c in columns])
    va = VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="skip")
    return va.transform(rows).select("i_item_sk", "features")


def mark_categorical(rows: DataFrame, num_values: dict[int, int], size: int, features: str = "features") -> DataFrame:
    """Describe the positions of a vector column in its metadata: those in
    ``num_values`` as categories with so many values, the others as numbers. Tree
    learners read this. The vectors stay as they are."""
    nominal = [{"idx": k, "num_vals": n} for k, n in sorted(num_values.items())]
    numeric = [{"idx": k} for k in range(size) if k not in num_values]
    return rows.withMetadata(features, {"ml_attr": {"attrs": {"nominal": nominal, "numeric": numeric}, "num_attrs": size}})


def feature_kinds(rows: DataFrame, features: str = "features") -> DataFrame:
    """What the metadata of a vector column says about each position."""
    attributes = rows.schema[features].metadata["ml_attr"]["attrs"]
    kinds = sorted((entry["idx"], kind, entry.get("num_vals")) for kind, entries in attributes.items() for entry in entries)
    return rows.sparkSession.createDataFrame(kinds, "feature_index int, kind string, num_values int")


def marked_item_features(item: DataFrame) -> DataFrame:
    """(i_item_sk, features): category and class from 0 on, marked as categories,
    then both prices. Items with a NULL among them are skipped."""
    columns = {"category": F.col("i_category_id") - 1, "class": F.col("i_class_id") - 1, "price": F.col("i_current_price"), "cost": F.col("i_wholesale_cost")}
    rows = item.select("i_item_sk", *(value.cast("double").alias(name) for name, value in columns.items()))
    highest = rows.agg(F.max("category"), F.max("class")).first()
    vectors = VectorAssembler(inputCols=list(columns), outputCol="features", handleInvalid="skip").transform(rows).select("i_item_sk", "features")
    return mark_categorical(vectors, {k: int(value) + 1 for k, value in enumerate(highest) if value is not None}, len(columns))


def even_positions(embeddings: DataFrame) -> DataFrame:
    """Every second value of the embedding (positions 0, 2, 4, ...) widened
    to double, as a dense vector."""
    evens = F.filter(F.col("embedding"), lambda x, i: F.pmod(i, F.lit(2)) == 0)
    vector = array_to_vector(F.transform(evens, lambda x: x.cast("double")))
    return embeddings.select("vec_id", F.when(F.col("embedding").isNotNull(), vector).alias("features"))


def embedding_vectors(embeddings: DataFrame) -> DataFrame:
    """Embedding values as a double vector; rows without an embedding cannot
    be used and are left out."""
    usable = embeddings.filter(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull()))
    # The optimizer may build vectors before it filters, so rows without one get zeros.
    found = usable.select(F.size("embedding")).first()
    zeros = F.array_repeat(F.lit(0.0), found[0] if found else 0)
    values = F.coalesce(F.transform("embedding", lambda x: F.coalesce(x.cast("double"), F.lit(0.0))), zeros)
    return usable.withColumn("features", array_to_vector(values)).drop("embedding")


def embedding_features(embeddings: DataFrame) -> DataFrame:
    """Labelled embeddings as double vectors with their labels."""
    return embedding_vectors(embeddings).filter(F.col("label").isNotNull()).select("vec_id", "label", "features")


# ---------------------------------------------------------------------------
# similarity search


def _token_sets(documents: DataFrame) -> DataFrame:
    toks = tokenize(documents)
    return (toks.select("doc_id", F.array_distinct(F.filter("tokens", lambda t: t != "")).alias("tokens"))
            .filter(F.size("tokens") > 0))


def _band_keys(sets: DataFrame, bands: int, rows_per_band: int, seed: int = SEED) -> DataFrame:
    """(set_id, band, bucket) of min-wise hashes of ``words``, which are 64-bit
    hashes themselves, so that a random linear function is enough to order them anew."""
    factors = np.random.default_rng(seed).integers(0, 2**63, (bands, rows_per_band, 2), np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                words = part.column(1).flatten().to_numpy().view(np.uint64)
                sizes = pc.list_value_length(part.column(1)).to_numpy()
                starts = np.cumsum(sizes) - sizes
                for band in range(bands):
                    key = np.zeros(len(part), np.uint64)
                    for factor, term in factors[band]:
                        key = (key ^ np.minimum.reduceat(words * factor + term, starts)) * factor
                        key ^= key >> np.uint64(29)
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.full(len(part), band, np.int32)), pa.array(key.view(np.int64))],
                                                     ["set_id", "band", "bucket"])
    return sets.select("set_id", "words").mapInArrow(keys, "set_id long, band int, bucket long")


def near_duplicates(documents: DataFrame, threshold: float = 0.8, bands: int = 20, rows_per_band: int = 5) -> DataFrame:
    """Document pairs whose token sets have Jaccard similarity >= threshold.

    Min-wise hashing with banding: each distinct token set gets ``bands *
    rows_per_band`` min-hashes, each band of ``rows_per_band``
    values becomes one bucket key, and sets sharing any bucket are
    candidates. A band matches with probability J**rows_per_band, so pairs
    at the threshold are found with probability
    1 - (1 - t**r)**b (0.9996 for the defaults) while dissimilar documents
    rarely share a whole band. Candidates are then scored exactly, on 64-bit
    hashes of their tokens. Documents with equal sets are compared once."""
    spark = documents.sparkSession
    out = new_work_dir(spark, "token-sets")
    hashed = _token_sets(documents).select("doc_id", F.array_sort(F.transform("tokens", lambda t: F.xxhash64(t))).alias("words"))
    write_table(hashed.select("doc_id", F.xxhash64("words").alias("set_id"), "words"), f"{out}/documents")
    members = spark.read.parquet(f"{out}/documents")
    write_table(members.select("set_id", "words").dropDuplicates(["set_id"]), f"{out}/sets")
    sets = spark.read.parquet(f"{out}/sets")
    write_table(_band_keys(sets, bands, rows_per_band), f"{out}/buckets")
    buckets = spark.read.parquet(f"{out}/buckets")
    a, b = buckets.withColumnRenamed("set_id", "set_a"), buckets.withColumnRenamed("set_id", "set_b")
    candidates = a.join(b, ["band", "bucket"]).filter("set_a < set_b").select("set_a", "set_b").distinct()
    common = F.size(F.array_intersect("words_a", "words_b"))
    scored = (candidates.join(sets.select(F.col("set_id").alias("set_a"), F.col("words").alias("words_a")), "set_a")
              .join(sets.select(F.col("set_id").alias("set_b"), F.col("words").alias("words_b")), "set_b")
              .select("set_a", "set_b", (common / (F.size("words_a") + F.size("words_b") - common)).alias("jaccard"))
              .filter(F.col("jaccard") >= threshold))
    left = members.select(F.col("set_id").alias("set_a"), F.col("doc_id").alias("a"))
    right = members.select(F.col("set_id").alias("set_b"), F.col("doc_id").alias("b"))
    between = scored.join(left, "set_a").join(right, "set_b").filter("a <> b")
    equal = left.join(right, F.col("set_a") == F.col("set_b")).filter("a < b").withColumn("jaccard", F.lit(1.0))
    return between.select("a", "b", "jaccard").unionByName(equal.select("a", "b", "jaccard")).select(
        F.least("a", "b").alias("doc_id_a"), F.greatest("a", "b").alias("doc_id_b"), "jaccard")


def nearest_neighbours(embeddings: DataFrame, k: int = 5, bucket_length: float = 2.0, tables: int = 4,
                       radius: float | None = None, seed: int = SEED) -> DataFrame:
    """Up to ``k`` approximate Euclidean nearest neighbours per embedding.

    Bucketed random projections propose candidate pairs (rows sharing a
    bucket in any of ``tables`` projections; within ``radius``, if given); candidates
    are ranked by their exact distance and the ``k`` closest kept per row.
    Pairs are compared by matrix products inside the tasks, which pass on
    only the closest ones of each row."""
    vecs = embedding_vectors(embeddings).select("vec_id", "features")
    lsh = BucketedRandomProjectionLSH(inputCol="features", outputCol="hashes", bucketLength=bucket_length,
                                      numHashTables=tables, seed=seed)
    hashed = lsh.fit(vecs).transform(vecs).select(
        "vec_id", vector_to_array("features").alias("x"),
        F.array(*[vector_to_array(F.col("hashes")[i])[0] for i in range(tables)]).alias("buckets"))
    pairs = closest_in_buckets(hashed.distinct(), k, radius if radius is not None else float("inf"))
    ranked = pairs.withColumn("rn", F.row_number().over(
        Window.partitionBy("vec_id").orderBy("distance", "neighbor_id")))
    return ranked.filter(F.col("rn") <= k).drop("rn")


# ---------------------------------------------------------------------------
# supervised models


def _classify(estimator, train: DataFrame, test: DataFrame, keep: list[str]) -> DataFrame:
    model = estimator.fit(train)
    return model.transform(test).select(*keep, "prediction")


def logistic(embeddings: DataFrame, reg_param: float = 0.01, max_iter: int = 100, tol: float = 1e-6) -> DataFrame:
    train, test = holdout(embedding_features(embeddings), "vec_id")
    lr = LogisticRegression(family="multinomial", regParam=reg_param, maxIter=max_iter, tol=tol)
    return _classify(lr, train, test, ["vec_id", "label"])


def _labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    return hashed_term_counts(tokenize(documents).join(labels.select("doc_id"), "doc_id")).join(labels, "doc_id")


def _compact(train: DataFrame, test: DataFrame):
    """Restrict hashed features to the indices that occur in training.

    A linear model with L2 regularization gives every feature absent from
    training a zero weight, so fitting in that subspace yields the same
    model while each optimizer step moves far shorter vectors. The indices
    come from a distributed count of non-zeros per feature (one vector of
    the feature-space size reaches the driver)."""
    nnz = train.select(Summarizer.numNonZeros(F.col("features")).alias("n")).first()["n"]
    indices = [int(i) for i in np.flatnonzero(nnz.toArray())]
    slicer = VectorSlicer(inputCol="features", outputCol="active", indices=indices)

    def apply(df):
        return slicer.transform(df).drop("features").withColumnRenamed("active", "features")
    return apply(train), apply(test)


def linear_svc_quality(documents: DataFrame, labels: DataFrame, reg_param: float = 0.1,
                       max_iter: int = 100, tol: float = 1e-6) -> DataFrame:
    """Linear SVM for document quality on hashed term counts, fitted in the
    subspace of features present in training (see :func:`_compact`)."""
    data = _labelled_documents(documents, labels.filter("quality is not null")).withColumn("label", F.col("quality").cast("double"))
    train, test = _compact(*holdout(data, "doc_id"))
    svc = LinearSVC(regParam=reg_param, maxIter=max_iter, tol=tol)
    return _classify(svc, train, test, ["doc_id", "quality"])


def bayes_toxic(documents: DataFrame, labels: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Multinomial Bayes on the full hashed term counts, so the smoothing
    denominator counts all ``num_features`` indices."""
    data = _labelled_documents(documents, labels.filter("toxic is not null")).withColumn("label", F.col("toxic").cast("double"))
    train, test = holdout(data, "doc_id")
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial")
    return _classify(nb, train, test, ["doc_id", "toxic"])


def tree_classifier(embeddings: DataFrame, depth: int = 5, seed: int = SEED) -> DataFrame:
    train, test = holdout(embedding_features(embeddings), "vec_id")
    return _classify(DecisionTreeClassifier(maxDepth=depth, seed=seed), train, test, ["vec_id", "label"])


def forest_classifier(embeddings: DataFrame, depth: int = 5, trees: int = 10, seed: int = SEED) -> DataFrame:
    train, test = holdout(embedding_features(embeddings), "vec_id")
    rf = RandomForestClassifier(maxDepth=depth, numTrees=trees, seed=seed)
    return _classify(rf, train, test, ["vec_id", "label"])


def boosted_classifier(embeddings: DataFrame, depth: int = 5, rounds: int = 10, seed: int = SEED,
                       positive_label: int = 0) -> DataFrame:
    data = (embedding_features(embeddings)
            .withColumn("is_zero", (F.col("label") == positive_label).cast("int"))
            .withColumn("label", F.col("is_zero").cast("double")))
    train, test = holdout(data, "vec_id")
    return _classify(GBTClassifier(maxDepth=depth, maxIter=rounds, seed=seed), train, test, ["vec_id", "is_zero"])


SALES_FEATURES = ["ss_quantity", "ss_sales_price", "ss_wholesale_cost", "ss_coupon_amt"]


def sales_profit_data(store_sales: DataFrame) -> DataFrame:
    """Lines with all four features and the net profit present; features as
    doubles, net profit as the label."""
    cols = SALES_FEATURES + ["ss_net_profit"]
    rows = store_sales.dropna(subset=cols).select(
        "ss_ticket_number", "ss_item_sk", *[F.col(c).cast("double").alias(c) for c in SALES_FEATURES],
        F.col("ss_net_profit").cast("double").alias("label"))
    return VectorAssembler(inputCols=SALES_FEATURES, outputCol="features").transform(rows)


def _regress(estimator, store_sales: DataFrame) -> DataFrame:
    train, test = holdout(sales_profit_data(store_sales), "ss_ticket_number")
    return _classify(estimator, train, test, ["ss_ticket_number", "ss_item_sk", "label"])


def linear_regression(store_sales: DataFrame, reg_param: float = 0.01, max_iter: int = 100,
                      tol: float = 1e-6) -> DataFrame:
    return _regress(LinearRegression(regParam=reg_param, maxIter=max_iter, tol=tol, solver="l-bfgs"), store_sales)


def glm(store_sales: DataFrame, family: str = "gaussian", link: str = "identity", reg_param: float = 0.01,
        max_iter: int = 25, tol: float = 1e-6) -> DataFrame:
    return _regress(GeneralizedLinearRegression(family=family, link=link, regParam=reg_param, maxIter=max_iter,
                                                tol=tol), store_sales)


def tree_regressor(store_sales: DataFrame, depth: int = 5, seed: int = SEED) -> DataFrame:
    return _regress(DecisionTreeRegressor(maxDepth=depth, seed=seed), store_sales)


def forest_regressor(store_sales: DataFrame, depth: int = 5, trees: int = 10, seed: int = SEED) -> DataFrame:
    return _regress(RandomForestRegressor(maxDepth=depth, numTrees=trees, seed=seed), store_sales)


# ---------------------------------------------------------------------------
# clustering and topics


def _nearest(x: np.ndarray, centers: dict[int, np.ndarray]) -> np.ndarray:
    """The centre closest to each row; ties go to the lowest number."""
    numbers = np.array(sorted(centers))
    points = np.stack([centers[i] for i in numbers])
    return numbers[((points * points).sum(1) - 2 * (x @ points.T)).argmin(1)]


def _lloyd_step(rows: DataFrame, before: dict[int, np.ndarray], centers: dict[int, np.ndarray]) -> tuple[int, dict[int, np.ndarray]]:
    """How many rows change their cluster from centres ``before`` to
    ``centers``, and the means of the clusters of ``centers``. Each task sums up its rows."""
    def sums(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            cluster = _nearest(x, centers)
            moved = cluster != _nearest(x, before)
            for c in np.unique(cluster):
                own = cluster == c
                total[c] = total.get(c, 0.0) + np.concatenate(([own.sum(), moved[own].sum()], x[own].sum(0)))
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))], ["cluster", "sums"])

    totals: dict[int, np.ndarray] = {}
    for r in sorted(rows.select("x").mapInArrow(sums, "cluster int, sums array<double>").collect()):
        totals[r["cluster"]] = totals.get(r["cluster"], 0.0) + np.array(r["sums"])
    return int(sum(t[1] for t in totals.values())), {c: t[2:] / t[0] for c, t in totals.items()}


def kmeans(embeddings: DataFrame, k: int = 10, max_iter: int = 20, tol: float = 1e-4, seed: int = SEED) -> DataFrame:
    """k-means clusters, refined until every row's cluster is the nearest
    mean of its cluster's rows.

    After MLlib's fit, Lloyd steps go on until none moves a row. An assignment
    depends on the centres only, so each step is one pass over the cached
    vectors, and only sums by cluster (k x dim numbers a task) reach the driver."""
    vecs = embedding_vectors(embeddings).select("vec_id", "features")
    fitted = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed).fit(vecs)
    centers = dict(enumerate(fitted.clusterCenters()))
    rows = vecs.select("vec_id", vector_to_array("features").alias("x"))
    cached = rows.select("x").persist()
    _, means = _lloyd_step(cached, centers, centers)
    while means:
        moved, after = _lloyd_step(cached, centers, means)
        centers, means = means, after if moved else {}
    cached.unpersist()

    def assign(batches):
        for batch in batches:
            cluster = _nearest(batch.column(1).flatten().to_numpy().reshape(len(batch), -1), centers) if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32())], ["vec_id", "cluster"])
    return rows.mapInArrow(assign, "vec_id long, cluster int")


def _mixture_posteriors(x: np.ndarray, weights: np.ndarray, means: np.ndarray, variances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(posterior of each component, log-likelihood) by row, for diagonal covariances."""
    logs = np.stack([np.log(w) - 0.5 * (np.log(2 * np.pi * v) + (x - m) ** 2 / v).sum(1)
                     for w, m, v in zip(weights, means, variances, strict=True)], 1)
    top = logs.max(1, keepdims=True)
    total = top + np.log(np.exp(logs - top).sum(1, keepdims=True))
    posterior = np.exp(logs - total)
    return posterior / posterior.sum(1, keepdims=True), total[:, 0]


def gaussian_mixture(embeddings: DataFrame, k: int = 10, max_iter: int = 100, tol: float = 0.01,
                     seed: int = SEED) -> DataFrame:
    """Mixture of ``k`` Gaussians with diagonal covariances, fitted by
    expectation-maximization until the mean log-likelihood gains less than
    ``tol``. Variances never fall below a thousandth of the data's, so a
    component on a few rows stays regular.

    Each task sums its rows' posteriors, values and squares; the driver adds
    up k rows of sums for each task. Starting means are k rows picked by a hash
    of their ids, so the start doesn't depend on how the rows are partitioned."""
    vecs = embedding_vectors(embeddings).select("vec_id", vector_to_array("features").alias("x"))
    start = vecs.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(k).collect()
    if not start:
        return vecs.select("vec_id", F.lit(0).alias("cluster"), array_to_vector("x").alias("probability"))
    spread = embedding_vectors(embeddings).select(Summarizer.variance(F.col("features")).alias("v")).first()["v"].toArray()
    means = np.array([r["x"] for r in start])
    floor = np.maximum(spread / 1000, 1e-9)
    weights, variances = np.full(len(means), 1 / len(means)), np.tile(np.maximum(spread, floor), (len(means), 1))
    before = -np.inf
    for _ in range(max_iter):
        def sums(batches, model=(weights, means, variances)):
            total = 0.0
            for batch in batches:
                x = np.stack(batch["x"].to_numpy())
                posterior, likelihood = _mixture_posteriors(x, *model)
                ones = np.ones((len(x), 1))
                total = total + posterior.T @ np.hstack([ones, likelihood[:, None], x, x * x])
            if not np.isscalar(total):
                yield pd.DataFrame({"component": range(len(total)), "sums": list(total)})
        parts = vecs.select("x").mapInPandas(sums, "component int, sums array<double>").collect()
        total = np.zeros((len(means), 2 + 2 * means.shape[1]))
        for r in sorted(parts, key=lambda r: (r["component"], r["sums"])):
            total[r["component"]] += r["sums"]
        mass = np.maximum(total[:, :1], 1e-12)
        weights = (mass / mass.sum())[:, 0]
        means = total[:, 2:2 + means.shape[1]] / mass
        variances = np.maximum(total[:, 2 + means.shape[1]:] / mass - means ** 2, floor)
        likelihood = total[:, 1].sum() / total[:, 0].sum()
        if likelihood - before < tol:
            break
        before = likelihood

    def assign(batches, model=(weights, means, variances)):
        for batch in batches:
            posterior, _ = _mixture_posteriors(np.stack(batch["x"].to_numpy()), *model)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": posterior.argmax(1), "p": list(posterior)})
    return vecs.mapInPandas(assign, "vec_id long, cluster int, p array<double>").select(
        "vec_id", "cluster", array_to_vector("p").alias("probability"))


def vocabulary(tokens: DataFrame, size: int = 10000) -> list[str]:
    """The ``size`` most frequent non-empty tokens, ties by ascending token
    (a distributed count, then a bounded top-k)."""
    counts = (tokens.select(F.explode("tokens").alias("t")).filter(F.col("t") != "")
              .groupBy("t").agg(F.count(F.lit(1)).alias("n")))
    return [r["t"] for r in counts.orderBy(F.desc("n"), "t").limit(size).collect()]


def topics(documents: DataFrame, k: int = 10, max_iter: int = 10, optimizer: str = "online",
           vocab_size: int = 10000, seed: int = SEED) -> DataFrame:
    """LDA topic mixture per document over the most frequent tokens. A document
    with none of them has the prior, an even mixture."""
    toks = tokenize(documents).select("doc_id", F.filter(F.coalesce("tokens", F.array().cast("array<string>")),
                                                         lambda t: t != "").alias("tokens"))
    cv = CountVectorizerModel.from_vocabulary(vocabulary(toks, vocab_size), inputCol="tokens", outputCol="features")
    counted = cv.transform(toks).select("doc_id", "features")
    # Every iteration reads the counts, which are much cheaper to keep than to count again.
    cached = counted.persist(StorageLevel.DISK_ONLY)
    model = LDA(k=k, maxIter=max_iter, optimizer=optimizer, seed=seed).fit(cached)
    cached.unpersist()
    mixture = vector_to_array("topicDistribution")
    empty = F.aggregate(mixture, F.lit(0.0), lambda total, x: total + x) < 0.5
    return model.transform(counted).select("doc_id", F.when(
        empty, array_to_vector(F.array_repeat(F.lit(1.0 / k), k))).otherwise(F.col("topicDistribution")).alias("topic_distribution"))


# ---------------------------------------------------------------------------
# recommendation and baskets


def purchase_ratings(store_sales: DataFrame, cap: int = 5) -> DataFrame:
    """Implicit ratings: lines per (customer, item), capped, as a float."""
    return (store_sales.filter(F.col("ss_customer_sk").isNotNull())
            .groupBy(F.col("ss_customer_sk").alias("user"), F.col("ss_item_sk").alias("item"))
            .agg(F.least(F.count(F.lit(1)), F.lit(cap)).cast("float").alias("rating")))


def ratings_holdout(ratings: DataFrame, modulus: int = 5) -> DataFrame:
    """Training and test ratings: pairs with (user*31 + item) mod 5 = 0 are
    test candidates, kept only if their user and item occur in training."""
    cand = F.pmod(F.col("user") * F.lit(31) + F.col("item"), F.lit(modulus)) == 0
    train = ratings.filter(~cand)
    users = train.select(F.col("user").alias("u")).distinct()
    items = train.select(F.col("item").alias("i")).distinct()
    test = (ratings.filter(cand).join(users, F.col("user") == F.col("u"), "left_semi")
            .join(items, F.col("item") == F.col("i"), "left_semi"))
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def _with_integer_ids(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>_id`` for each of ``columns``: its value if all values are
    32-bit integers, or else the position among its distinct values."""
    ends = rows.agg(*[end(c).alias(f"{end.__name__}_{c}") for c in columns for end in (F.min, F.max)]).first()
    for c in columns:
        if ends[f"min_{c}"] is None or -2**31 <= ends[f"min_{c}"] <= ends[f"max_{c}"] < 2**31:
            rows = rows.withColumn(f"{c}_id", F.col(c))
        else:
            rows = rows.join(with_global_position(rows.select(c).distinct(), [c], position_col=f"{c}_id"), c)
    return rows


def als_predictions(split: DataFrame, rank: int = 10, reg_param: float = 0.1, max_iter: int = 10,
                    seed: int = SEED) -> DataFrame:
    """Predicted ratings of the test rows. MLlib takes only 32-bit ids, so larger
    ones are numbered first."""
    numbered = _with_integer_ids(split, ["user", "item"])
    train = numbered.filter(F.col("split") == "train")
    test = numbered.filter(F.col("split") == "test")
    als = ALS(rank=rank, regParam=reg_param, maxIter=max_iter, seed=seed, userCol="user_id", itemCol="item_id",
              ratingCol="rating", coldStartStrategy="drop")
    return als.fit(train).transform(test).select("user", "item", "rating", F.col("prediction").cast("float"))


def ticket_baskets(store_sales: DataFrame) -> DataFrame:
    return store_sales.groupBy("ss_ticket_number").agg(F.collect_set("ss_item_sk").alias("items"))


def frequent_itemsets(store_sales: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Frequent item sets of store tickets (FP-growth), items ascending."""
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.5)
    model = fp.fit(ticket_baskets(store_sales))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


# ---------------------------------------------------------------------------
# planted labels and sweeps


def planted_linear_weights(n: int = 64) -> list[float]:
    """Weights of the planted linear model: ((37 j) mod 201 - 100) / 100."""
    return [((37 * j) % 201 - 100) / 100 for j in range(n)]


def label_linear(embeddings: DataFrame, intercept: float = 0.05) -> DataFrame:
    """Margin of the planted linear model, its sign as a binary label and
    the Poisson mean exp(min(margin, 10)) of the log link."""
    w = F.array(*[F.lit(v) for v in planted_linear_weights()])
    x = F.transform("embedding", lambda v: v.cast("double"))
    margin = F.aggregate(F.zip_with(x, w, lambda a, b: F.coalesce(a * b, F.lit(0.0))), F.lit(0.0),
                         lambda acc, v: acc + v) + F.lit(intercept)
    return (embeddings.select("vec_id", margin.alias("margin"))
            .select("vec_id", "margin", F.col("margin").alias("label_linear"),
                    F.when(F.col("margin") > 0, 1.0).otherwise(0.0).alias("label_binary"),
                    F.exp(F.least(F.col("margin"), F.lit(10.0))).alias("label_count")))


def parameter_sweep(embeddings: DataFrame, reg_params=(0.0, 0.01, 0.1), max_iters=(10, 100)) -> DataFrame:
    """Fit the logistic classifier for every grid combination and report the
    training and held-out weighted F1 of each."""
    data = embedding_features(embeddings).withColumn(
        "split", F.when(F.pmod(F.col("vec_id"), F.lit(5)) == 0, "test").otherwise("train"))
    train = data.filter(F.col("split") == "train")
    lr = LogisticRegression(family="multinomial", tol=1e-6)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).addGrid(lr.maxIter, list(max_iters)).build()
    rows = []
    for index, model in lr.fitMultiple(train, grid):
        params = grid[index]
        scores = (weighted_f1(model.transform(data), by=["split"])
                  .groupBy().pivot("split", ["train", "test"]).agg(F.first("weighted_f1")))
        rows.append(scores.select(F.lit(float(params[lr.regParam])).alias("reg_param"),
                                  F.lit(int(params[lr.maxIter])).alias("max_iter"),
                                  F.col("train").alias("training_score"), F.col("test").alias("test_score")))
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------------------
# runners


def run_tokenize(spark: SparkSession, root: str) -> DataFrame:
    return tokenize(read_table(spark, root, "documents"))


def run_hashing_tf(spark: SparkSession, root: str) -> DataFrame:
    return hashed_term_counts(tokenize(read_table(spark, root, "documents")))


def run_word2vec(spark: SparkSession, root: str) -> DataFrame:
    return word_vectors(tokenize(read_table(spark, root, "documents")))


def run_string_index(spark: SparkSession, root: str) -> DataFrame:
    return index_categories(read_table(spark, root, "item"))


def run_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return one_hot_categories(index_categories(read_table(spark, root, "item")))


def run_bucketize(spark: SparkSession, root: str) -> DataFrame:
    return bucketize_net_paid(read_table(spark, root, "store_sales"))


def run_assemble(spark: SparkSession, root: str) -> DataFrame:
    return assemble_item_features(read_table(spark, root, "item"))


def run_mark_categorical(spark: SparkSession, root: str) -> DataFrame:
    return feature_kinds(marked_item_features(read_table(spark, root, "item")))


def run_slice(spark: SparkSession, root: str) -> DataFrame:
    return even_positions(read_table(spark, root, "embeddings"))


def run_minhash(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(read_table(spark, root, "documents"))


def run_random_projection(spark: SparkSession, root: str) -> DataFrame:
    return nearest_neighbours(read_table(spark, root, "embeddings"))


def run_logistic(spark: SparkSession, root: str) -> DataFrame:
    return logistic(read_table(spark, root, "embeddings"))


def run_linear_svc(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return linear_svc_quality(t.documents, t.labels)


def run_bayes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bayes_toxic(t.documents, t.labels)


def run_tree_classifier(spark: SparkSession, root: str) -> DataFrame:
    return tree_classifier(read_table(spark, root, "embeddings"))


def run_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    return forest_classifier(read_table(spark, root, "embeddings"))


def run_boosted_classifier(spark: SparkSession, root: str) -> DataFrame:
    return boosted_classifier(read_table(spark, root, "embeddings"))


def run_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    return linear_regression(read_table(spark, root, "store_sales"))


def run_glm(spark: SparkSession, root: str) -> DataFrame:
    return glm(read_table(spark, root, "store_sales"))


def run_tree_regressor(spark: SparkSession, root: str) -> DataFrame:
    return tree_regressor(read_table(spark, root, "store_sales"))


def run_forest_regressor(spark: SparkSession, root: str) -> DataFrame:
    return forest_regressor(read_table(spark, root, "store_sales"))


def run_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return kmeans(read_table(spark, root, "embeddings"))


def run_gaussian_mixture(spark: SparkSession, root: str) -> DataFrame:
    return gaussian_mixture(read_table(spark, root, "embeddings"))


def run_lda(spark: SparkSession, root: str) -> DataFrame:
    return topics(read_table(spark, root, "documents"))


def run_ratings_holdout(spark: SparkSession, root: str) -> DataFrame:
    return ratings_holdout(purchase_ratings(read_table(spark, root, "store_sales")))


def run_als(spark: SparkSession, root: str) -> DataFrame:
    return als_predictions(ratings_holdout(purchase_ratings(read_table(spark, root, "store_sales"))))


def run_frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return frequent_itemsets(read_table(spark, root, "store_sales"))


def run_score_classifier(spark: SparkSession, root: str) -> DataFrame:
    return weighted_f1(logistic(read_table(spark, root, "embeddings")))


def run_score_regressor(spark: SparkSession, root: str) -> DataFrame:
    return rmse(linear_regression(read_table(spark, root, "store_sales")))


def run_parameter_sweep(spark: SparkSession, root: str) -> DataFrame:
    return parameter_sweep(read_table(spark, root, "embeddings"))


def run_label_linear(spark: SparkSession, root: str) -> DataFrame:
    return label_linear(read_table(spark, root, "embeddings"))
