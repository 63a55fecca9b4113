"""Brute-force nearest-neighbour search in DuckDB SQL."""

THREE_NEAREST_VECTORS_SQL = """
WITH usable AS MATERIALIZED (
         SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
         WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
           AND len([x FOR x IN embedding IF x <> 0]) > 0),
     scores AS (
         SELECT q.vec_id AS question_id, u.vec_id AS unit_id, list_cosine_similarity(q.vector, u.vector) AS similarity
         FROM usable q JOIN usable u ON q.vec_id <> u.vec_id)
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY round(similarity, 9) DESC, unit_id))::INTEGER
           AS match_rank,
       unit_id, similarity
FROM scores QUALIFY match_rank <= 3
"""
