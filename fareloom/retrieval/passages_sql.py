"""DuckDB reference queries for document chunking and brute-force passage retrieval."""

DOCUMENT_CHUNKS_SQL = """
SELECT doc_id, (start_char // 800)::INTEGER AS unit_no, start_char, substr(text, start_char + 1, 1000) AS unit_text
FROM (SELECT *, unnest(range(0, greatest(length(text) - 200, 1), 800)) AS start_char FROM documents WHERE text <> '')
"""

TOP_PASSAGES_SQL = rf"""
WITH units AS ({DOCUMENT_CHUNKS_SQL}),
     unit_words AS (
         SELECT doc_id, unit_no, lower(run) AS word, count(*) AS n,
                sqrt(sum(count(*) * count(*)) OVER (PARTITION BY doc_id, unit_no)) AS norm
         FROM (SELECT doc_id, unit_no, unnest(regexp_extract_all(unit_text, '\pL+')) AS run FROM units)
         GROUP BY 1, 2, 3),
     question_words AS (
         SELECT item_id, lower(run) AS word, count(*) AS n,
                sqrt(sum(count(*) * count(*)) OVER (PARTITION BY item_id)) AS norm
         FROM (SELECT item_id, unnest(regexp_extract_all(text, '\pL+')) AS run FROM benchmark)
         GROUP BY 1, 2),
     scores AS (
         SELECT item_id, doc_id, unit_no, sum(q.n * u.n) / any_value(q.norm * u.norm) AS similarity
         FROM question_words q JOIN unit_words u USING (word) GROUP BY ALL),
     best AS (
         SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, doc_id, unit_no) AS place
         FROM scores QUALIFY place <= 3)
SELECT item_id, place::INTEGER AS match_rank, doc_id, unit_no, similarity, unit_text
FROM best JOIN units USING (doc_id, unit_no)
"""
