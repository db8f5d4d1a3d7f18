"""Model workloads: exact checks where the answer is fixed (tokens, hashes,
scores, itemsets), brute force for similarity search, and held-out quality
against trivial predictors for trained models."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import ml


@pytest.fixture(scope="module")
def docs01(spark, sf01):
    return spark.read.parquet(f"{sf01}/documents.parquet")


def _majority_share(rows, label):
    counts = Counter(r[label] for r in rows)
    return max(counts.values()) / sum(counts.values())


def _train_majority_share(spark, root, table, key, label):
    df = spark.read.parquet(f"{root}/{table}.parquet").filter(F.pmod(F.col(key), F.lit(5)) != 0)
    return _majority_share(df.select(label).collect(), label)


def _accuracy(rows, label):
    return sum(1 for r in rows if float(r[label]) == r["prediction"]) / len(rows)


# ---------------------------------------------------------------------------
# features


def test_tokenize_odd_texts(spark):
    # made-up texts covering separators, case and non-ASCII spaces
    texts = [(1, "  Ab\tc\n\nD  "), (2, ""), (3, " \t "), (4, "x Y z"), (5, None)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["doc_id"]: r["tokens"] for r in ml.tokenize(df).collect()}
    assert got[1] == ["", "", "ab", "c", "", "d"]
    assert got[2] == [""] and got[3] == []
    empty = ml.hashed_term_counts(ml.tokenize(df.filter("doc_id = 2"))).first()["features"]
    assert empty.values.tolist() == [1.0]
    assert got[4] == ["x y", "z"]
    assert got[5] is None


def _murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 (x86, 32-bit) as a signed int."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    rotl = lambda x, r: ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    if tail:
        k = int.from_bytes(tail, "little")
        h ^= rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
    h ^= len(data)
    for shift, mul in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        h = ((h ^ (h >> shift)) * mul) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_counts_use_murmur3(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(20)
    toks = {r["doc_id"]: r["tokens"] for r in ml.tokenize(docs).collect()}
    vecs = {r["doc_id"]: r["features"] for r in ml.hashed_term_counts(ml.tokenize(docs)).collect()}
    for doc_id, vec in vecs.items():
        expected = Counter(_murmur3_x86_32(t.encode("utf-8")) % ml.HASHED_FEATURES for t in toks[doc_id])
        assert vec.size == ml.HASHED_FEATURES
        assert dict(zip(vec.indices.tolist(), vec.values.tolist())) == {k: float(v) for k, v in expected.items()}


def test_word_vectors_shape_and_mean_rule(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    twin = docs.limit(1).withColumn("doc_id", F.lit(-1).cast("long"))
    rows = {r["doc_id"]: r["vector"] for r in ml.word_vectors(ml.tokenize(docs.unionByName(twin))).collect()}
    assert len(rows) == docs.count() + 1
    assert all(v.size == 100 for v in rows.values())
    original = docs.limit(1).first()["doc_id"]
    assert np.allclose(rows[original].toArray(), rows[-1].toArray())


# ---------------------------------------------------------------------------
# similarity search


def test_near_duplicates_recall_and_exact_scores(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = {(r["doc_id_a"], r["doc_id_b"]): r["jaccard"] for r in ml.near_duplicates(docs).collect()}
    sets = {r["doc_id"]: set(t for t in r["tokens"] if t) for r in ml.tokenize(docs).collect() if r["tokens"]}
    sets = {k: v for k, v in sets.items() if v}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            truth[(a, b)] = j
    assert all(abs(got[p] - len(sets[p[0]] & sets[p[1]]) / len(sets[p[0]] | sets[p[1]])) < 1e-12 for p in got)
    assert all(j >= 0.8 for j in got.values())
    if truth:
        assert len(set(got) & set(truth)) >= 0.9 * len(truth)


def test_nearest_neighbours_recall(spark, sf001):
    emb = pq.read_table(f"{sf001}/embeddings.parquet").to_pandas()
    x = np.stack(emb["embedding"].values).astype(float)
    ids = emb["vec_id"].to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    kth = np.sort(d, axis=1)[:, 4]
    pos = {v: i for i, v in enumerate(ids)}
    rows = ml.nearest_neighbours(spark.read.parquet(f"{sf001}/embeddings.parquet")).collect()
    assert rows and all(r["vec_id"] != r["neighbor_id"] for r in rows)
    good = 0
    for r in rows:
        i, j = pos[r["vec_id"]], pos[r["neighbor_id"]]
        assert abs(r["distance"] - d[i, j]) < 1e-9
        good += d[i, j] <= kth[i] + 1e-12
    assert good >= 0.8 * len(rows)
    assert max(Counter(r["vec_id"] for r in rows).values()) <= 5


# ---------------------------------------------------------------------------
# trained models


def _planted(spark, root):
    """Embeddings relabelled by the planted linear model, so that a working
    classifier has something to recover."""
    emb = spark.read.parquet(f"{root}/embeddings.parquet")
    planted = ml.label_linear(emb).select("vec_id", F.col("label_binary").cast("int").alias("label"))
    return emb.drop("label").join(planted, "vec_id")


def _share(df, label):
    rows = df.filter(F.pmod("vec_id", F.lit(5)) != 0).select(label).collect()
    return _majority_share(rows, label)


def test_classifiers_recover_a_planted_model(spark, sf01):
    emb = _planted(spark, sf01)
    share = _share(emb, "label")
    for model in (ml.logistic, ml.tree_classifier, ml.forest_classifier):
        rows = model(emb).collect()
        assert rows and _accuracy(rows, "label") > share, model.__name__


def test_boosted_classifier_beats_majority_f1(spark, sf01, sf001):
    emb = _planted(spark, sf01).withColumn("label", F.when(F.col("label") == 1, 0).otherwise(1))
    preds = ml.boosted_classifier(emb)
    zero_share = emb.filter(F.pmod("vec_id", F.lit(5)) != 0).agg(
        F.avg((F.col("label") == 0).cast("double"))).first()[0]
    majority = 1.0 if zero_share > 0.5 else 0.0
    f1 = ml.weighted_f1(preds, label="is_zero").first()[0]
    base = ml.weighted_f1(preds.withColumn("prediction", F.lit(majority)), label="is_zero").first()[0]
    assert f1 > base
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    nb = ml.bayes_toxic(docs, labels).collect()
    assert nb and set(r["prediction"] for r in nb) <= {0.0, 1.0}


def test_regressors_beat_the_mean(spark, sf01):
    sales = spark.read.parquet(f"{sf01}/store_sales.parquet")
    data = ml.sales_profit_data(sales)
    train_mean = data.filter(F.pmod("ss_ticket_number", F.lit(5)) != 0).agg(F.avg("label")).first()[0]
    for model in (ml.linear_regression, ml.glm, ml.tree_regressor, ml.forest_regressor):
        preds = model(sales)
        err = ml.rmse(preds).first()[0]
        base = ml.rmse(preds.withColumn("prediction", F.lit(train_mean))).first()[0]
        assert err < base, model.__name__


def test_kmeans_assignment_is_stable(spark, sf001):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet")
    got = {r["vec_id"]: r["cluster"] for r in ml.kmeans(emb).collect()}
    table = pq.read_table(f"{sf001}/embeddings.parquet").to_pandas()
    x = np.stack(table["embedding"].values).astype(float)
    labels = np.array([got[v] for v in table["vec_id"]])
    centers = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    for i, c in enumerate(labels):
        dist = {k: ((x[i] - m) ** 2).sum() for k, m in centers.items()}
        assert dist[c] <= min(dist.values()) * (1 + 1e-6) + 1e-12


def test_mixture_and_topics_are_distributions(spark, sf001):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet")
    for r in ml.gaussian_mixture(emb).collect():
        p = r["probability"].toArray()
        assert abs(p.sum() - 1) < 1e-9 and (p >= 0).all() and r["cluster"] == int(np.argmax(p))
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = ml.topics(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        t = r["topic_distribution"].toArray()
        assert abs(t.sum() - 1) < 1e-6 and (t >= 0).all()


def test_recommender_beats_the_mean(spark, sf01):
    split = ml.ratings_holdout(ml.purchase_ratings(spark.read.parquet(f"{sf01}/store_sales.parquet")))
    preds = ml.als_predictions(split)
    mean = split.filter(F.col("split") == "train").agg(F.avg("rating")).first()[0]
    assert ml.rmse(preds, "rating").first()[0] < ml.rmse(preds.withColumn("prediction", F.lit(mean)), "rating").first()[0]


def test_frequent_itemsets_brute_force(spark, odd):
    sales = spark.read.parquet(f"{odd}/store_sales.parquet")
    got = {tuple(r["items"]): r["freq"] for r in ml.frequent_itemsets(sales).collect()}
    baskets = [frozenset(r["items"]) for r in ml.ticket_baskets(sales).collect()]
    need = math.ceil(0.01 * len(baskets))
    counts = Counter(i for b in baskets for i in b)
    frequent = {(i,): c for i, c in counts.items() if c >= need}
    level = [set(k) for k in frequent]
    while level:
        nxt = {}
        for a, b in itertools.combinations(level, 2):
            u = a | b
            if len(u) == len(a) + 1:
                key = tuple(sorted(u))
                if key not in nxt:
                    c = sum(1 for bk in baskets if u <= bk)
                    if c >= need:
                        nxt[key] = c
        frequent.update(nxt)
        level = [set(k) for k in nxt]
    assert got == frequent


def test_scores_match_hand_computation(spark):
    rows = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 0.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    f1 = ml.weighted_f1(df).first()[0]
    # label 0: P=1/2 R=1/2 F=1/2; label 1: P=2/3 R=1 F=0.8; label 2: never predicted, F=0
    assert abs(f1 - (2 / 5 * 0.5 + 2 / 5 * 0.8)) < 1e-12
    assert ml.weighted_f1(spark.createDataFrame([], "label double, prediction double")).first()[0] is None
    err = ml.rmse(spark.createDataFrame([(1.0, 2.0), (3.0, None), (0.0, 2.0)], "label double, prediction double"))
    assert abs(err.first()[0] - math.sqrt((1 + 4) / 2)) < 1e-12


def test_parameter_sweep_rows(spark, sf001):
    emb = _planted(spark, sf001)
    rows = ml.parameter_sweep(emb).collect()
    assert len(rows) == 6
    assert {(r["reg_param"], r["max_iter"]) for r in rows} == set(itertools.product([0.0, 0.01, 0.1], [10, 100]))
    assert all(0 <= r["training_score"] <= 1 and 0 <= r["test_score"] <= 1 for r in rows)
    assert max(r["test_score"] for r in rows) > _share(emb, "label")


def test_tree_learners_see_marked_categories(spark):
    """The label depends on single categories, which one split on a set tells apart."""
    from pyspark.ml.classification import DecisionTreeClassifier
    items = spark.createDataFrame([(k, k % 6 + 1, k % 3 + 1, float(k % 7), 1.0) for k in range(300)] + [(900, None, 9, 1.0, 1.0)],
                                  "i_item_sk long, i_category_id int, i_class_id int, i_current_price double, i_wholesale_cost double")
    marked = ml.marked_item_features(items)
    assert [tuple(r) for r in ml.feature_kinds(marked).collect()] == [(0, "nominal", 6), (1, "nominal", 9), (2, "numeric", None), (3, "numeric", None)]
    assert marked.filter("i_item_sk = 8").first()["features"].toArray().tolist() == [2.0, 2.0, 1.0, 1.0]
    labelled = marked.withColumn("label", (F.pmod("i_item_sk", F.lit(6)).isin(0, 3, 4)).cast("double"))
    tree = DecisionTreeClassifier(maxDepth=1).fit(labelled)
    assert "feature 0 in {" in tree.toDebugString and tree.transform(labelled).filter("prediction <> label").isEmpty()


def test_recommender_takes_ids_beyond_32_bits(spark):
    # made-up ratings: each user gives the same rating to all items
    rows = [(10**10 + u, 5 * 10**9 + i, float(u % 5 + 1), "test" if (u + i) % 5 == 0 else "train") for u in range(20) for i in range(20)]
    split = spark.createDataFrame(rows, "user long, item long, rating float, split string")
    found = ml.als_predictions(split).collect()
    assert {(r["user"], r["item"]) for r in found} == {(u, i) for u, i, _, part in rows if part == "test"}
    assert all(abs(r["prediction"] - r["rating"]) < 0.5 for r in found)


def test_near_duplicates_of_copies_are_compared_once(spark):
    # made-up texts: 30 copies in changing word order, and a near copy of them
    words = [f"w{k}" for k in range(40)]
    rows = [(k, " ".join(words[k:] + words[:k])) for k in range(30)] + [(30, " ".join(words[1:])), (31, "other words"), (32, ""), (33, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id_a"], r["doc_id_b"]): r["jaccard"] for r in ml.near_duplicates(docs).collect()}
    assert got == {(a, b): 1.0 if b < 30 else 39 / 40 for b in range(31) for a in range(b)}
    sets = spark.createDataFrame([(1, [5, 6, 7]), (2, [7, 8])], "set_id long, words array<long>")
    assert ml._band_keys(sets, 4, 2).count() == 8


def test_lloyd_step_counts_moved_rows_and_sums_clusters(spark):
    rows = spark.createDataFrame([([0.0, 0.0],), ([2.0, 0.0],), ([10.0, 0.0],)], "x array<double>")
    before = {0: np.array([0.0, 0.0]), 1: np.array([3.0, 0.0])}
    moved, means = ml._lloyd_step(rows, before, {0: np.array([1.0, 0.0]), 1: np.array([9.0, 0.0])})
    assert moved == 1 and {c: m.tolist() for c, m in means.items()} == {0: [1.0, 0.0], 1: [10.0, 0.0]}


def test_topics_are_fitted_on_kept_counts(spark, sf001, monkeypatch):
    kept = []
    fit = ml.LDA.fit
    monkeypatch.setattr(ml.LDA, "fit", lambda self, rows: kept.append(rows.storageLevel.useDisk) or fit(self, rows))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(50)
    assert ml.topics(docs, max_iter=1).count() == docs.count() and kept == [True]
