"""Nearest neighbours against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from quarry.plans import ml


def test_neighbours_among_copies_without_a_table_of_pairs(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 8)).round(1)
    x[100:160] = x[0]
    rows = [(k, 0, v.tolist()) for k, v in enumerate(x)] + [(300, 0, None)]
    embeddings = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    # Close rows share one of these wide buckets.
    found = ml.nearest_neighbours(embeddings, k=5, bucket_length=1e6, tables=8)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    x = x.astype(np.float32).astype(float)
    expected = set()
    for k, v in enumerate(x):
        distance = np.sqrt(((x - v) ** 2).sum(1))
        closest = [j for j in np.lexsort((np.arange(300), distance.round(9))) if j != k][:5]
        expected |= {(k, int(j), round(float(distance[j]), 6)) for j in closest}
    assert {(r["vec_id"], r["neighbor_id"], round(r["distance"], 6)) for r in found.collect()} == expected
