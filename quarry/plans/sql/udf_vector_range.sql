-- Embedding positions 8 to 15 as doubles.
SELECT vec_id, list_transform(embedding[9:16], lambda x: CAST(x AS DOUBLE)) AS features FROM embeddings WHERE embedding IS NOT NULL
