"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

LINE_FREQUENCY_VERDICTS_SQL = r"""
WITH docs AS (
         SELECT doc_id, source, coalesce(text, '') AS text,
                regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
         FROM documents),
     starts AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
     windows AS (
         SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                                ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS phrase
         FROM starts),
     twins AS (SELECT * FROM windows WHERE len(phrase) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
     repeats AS (SELECT doc_id, count(DISTINCT place + step) AS covered FROM twins, range(8) steps(step) GROUP BY 1),
     lines AS (
         SELECT *, regexp_replace(lower(line), '[^\pL\pM]+', '', 'g') AS letters
         FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line FROM docs)),
     frequencies AS (
         SELECT *, count(DISTINCT content) OVER (PARTITION BY source, letters)
                   > greatest(5, 0.01 * count(DISTINCT content) OVER (PARTITION BY source)) AS boilerplate
         FROM lines WHERE letters != ''),
     losses AS (
         SELECT doc_id, sum(length(letters)) AS letters, sum(length(letters)) FILTER (boilerplate) AS lost
         FROM frequencies GROUP BY 1),
     doubled AS (
         SELECT doc_id, count(*) - count(DISTINCT line) AS surplus
         FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(surplus, 0) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND (2 * lost > letters OR letters - lost < 50) IS NOT TRUE AS kept,
       (2 * lost > letters OR letters - lost < 50) IS TRUE AS depleted
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN doubled USING (doc_id) LEFT JOIN losses USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
     grouped AS (SELECT *, sha1(payload) AS hex, min(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substring(hex, 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) & 31)]
           FOR place IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM grouped
"""

CONTAMINATED_DOCUMENTS_SQL = r"""
WITH texts AS (
         SELECT 'doc' AS kind, doc_id AS id, text FROM documents UNION SELECT 'item', item_id, text FROM benchmark),
     worded AS (SELECT kind, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts),
     widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE kind = 'item' AND len(words) > 0),
     places AS (
         SELECT kind, id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
         FROM worded),
     windows AS (
         SELECT *, list(word) OVER (PARTITION BY kind, id ORDER BY place
                                    ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
         FROM places),
     shingles AS (
         SELECT DISTINCT kind, id, phrase[:width] AS shingle
         FROM windows JOIN widths ON len(phrase) >= width AND (kind = 'doc' OR width = least(size, 5))),
     items AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE kind = 'item'),
     matches AS (
         SELECT held.id AS doc_id, count(*) / size AS containment
         FROM shingles held JOIN items USING (shingle) WHERE held.kind = 'doc'
         GROUP BY held.id, items.id, size HAVING 5 * count(*) >= 4 * size)
SELECT doc_id, count(containment) > 0 AS contaminated, coalesce(max(containment), 0) AS containment,
       count(containment) AS n_items
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id
"""
