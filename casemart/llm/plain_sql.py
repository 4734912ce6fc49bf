"""Reference SQL implementations of the corpus jobs.

The queries use DuckDB's dialect, refer to the source tables by name, and assume unique ids. They
are written for clarity rather than speed, and the tests compare the jobs' output against them.
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query.vec_id AS query_id,
  (row_number() OVER (PARTITION BY query.vec_id ORDER BY product DESC, other.vec_id))::INT AS rank,
  other.vec_id, product::BIGINT AS score
FROM vectors AS query, vectors AS other,
  LATERAL (SELECT list_dot_product(query.vector, other.vector) AS product)
WHERE query.vec_id % 50 = 0 AND other.vec_id <> query.vec_id
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest(list_transform(
    range(1, greatest(len(words) - 3, 1) + 1),
    lambda n: concat_ws(' ', words[n], words[n + 1], words[n + 2], words[n + 3])
  )) AS shingle
  FROM texts WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
  SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS common
  FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS (
  SELECT one_id, other_id
  FROM intersections
  JOIN sizes AS one ON one.doc_id = one_id
  JOIN sizes AS other ON other.doc_id = other_id
  WHERE 100 * common >= 85 * (one.n_shingles + other.n_shingles - common)
), reachable AS (
  SELECT doc_id, doc_id AS reached FROM documents
  UNION
  SELECT doc_id, other_id FROM reachable JOIN links ON one_id = reached
), components AS (
  SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM sizes JOIN components USING (doc_id)
"""

# The columns of quality_verdicts that do not depend on the fitted model.
QUALITY_SIGNALS = r"""
WITH texts AS (
  SELECT doc_id, content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
    list_filter(
      string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
    ) AS lines
  FROM (SELECT doc_id, coalesce(text, '') AS content FROM documents)
), windows AS (
  SELECT doc_id, unnest(
    list_transform(range(1, len(words) - 1), lambda n: {start: n, triple: words[n:n + 2]}),
    max_depth := 2
  )
  FROM texts
), covered AS (
  SELECT DISTINCT doc_id, unnest([start, start + 1, start + 2]) AS place
  FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1)
)
SELECT doc_id, len(words) AS n_words,
  length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  (SELECT count(*) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words,
  n_words < 50 OR 100 * (SELECT count(*) FROM covered WHERE covered.doc_id = texts.doc_id)
    > 50 * n_words AS base_failed
FROM texts
"""
