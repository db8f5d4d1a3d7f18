-- Even positions of each embedding, widened to double.
SELECT vec_id, list_transform(list_filter(embedding, lambda x, i: i % 2 = 1), lambda x: CAST(x AS DOUBLE)) AS features
FROM embeddings
