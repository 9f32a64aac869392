"""Reference SQL (DuckDB dialect) for the text operators, over the ``article_lines`` view.

Unlike the Spark operator, the SQL splits first and cleans each piece.
"""

TEXT_SCAN_SQL = """
SELECT line_id, CASE folder WHEN 'en' THEN 'English' WHEN 'fi' THEN 'Finnish' END AS language, text
FROM article_lines WHERE folder IN ('en', 'fi')
"""

TEXT_TOKENS_SQL = f"""
WITH pieces AS (
  SELECT line_id, language, unnest(string_split_regex(lower(text), '[ \\r\\n]')) AS piece
  FROM ({TEXT_SCAN_SQL})
),
cleaned AS (
  SELECT line_id, language,
    CASE language WHEN 'English' THEN regexp_replace(piece, '[^a-z-]', '', 'g')
                  ELSE regexp_replace(piece, '[^a-zåäö-]', '', 'g') END AS word
  FROM pieces
)
SELECT line_id, language, word FROM cleaned
WHERE word <> '' AND NOT starts_with(word, '-') AND NOT ends_with(word, '-')
  AND ((language = 'English' AND (length(word) > 1 OR word IN ('a', 'i')))
    OR (language = 'Finnish' AND length(word) > 1 AND NOT contains(word, 'wiki')))
"""

TEXT_TOKENS_STRICT_SQL = f"""
SELECT * FROM ({TEXT_TOKENS_SQL}) WHERE NOT contains(word, '--')
"""

WORD_COUNTS_SQL = f"""
SELECT language, word, CAST(count(*) AS BIGINT) AS count FROM ({TEXT_TOKENS_SQL}) GROUP BY language, word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_SQL}) WHERE language = 'English'
ORDER BY count DESC, word ASC LIMIT 10
"""

TOP_WORDS_OF_LENGTH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_SQL}) WHERE language = 'Finnish' AND length(word) = 5
ORDER BY count DESC, word ASC LIMIT 5
"""

LONGEST_FREQUENT_WORD_SQL = f"""
SELECT word, count FROM ({WORD_COUNTS_SQL})
WHERE language = 'Finnish' AND count > 150
ORDER BY length(word) DESC, count DESC, word ASC LIMIT 1
"""

LONGEST_FREQUENT_WORD_ALL_SQL = f"""
SELECT word, CAST(sum(count) AS BIGINT) AS count FROM ({WORD_COUNTS_SQL})
GROUP BY word HAVING sum(count) >= 150
ORDER BY length(word) DESC, count DESC, word ASC LIMIT 1
"""

AVG_WORD_LENGTH_SQL = f"""
SELECT language, round(avg(length(word)), 2) AS average_word_length
FROM ({TEXT_TOKENS_SQL}) GROUP BY language
"""

_REQUEST_TOKENS_SQL = TEXT_TOKENS_SQL.replace(
    TEXT_SCAN_SQL, "SELECT item_id AS line_id, 'English' AS language, text FROM benchmark"
)

ARTICLE_SEARCH_SQL = f"""
WITH f AS (
  SELECT article_id, word, count(*) AS f FROM ({TEXT_TOKENS_SQL}) JOIN article_lines USING (line_id)
  WHERE folder = 'en' GROUP BY article_id, word
),
article AS (SELECT article_id, sum(f) AS size FROM f GROUP BY article_id),
corpus AS (SELECT count(*) AS n_articles, avg(size) AS mean FROM article),
word AS (SELECT word, count(*) AS n FROM f GROUP BY word),
request AS (SELECT DISTINCT line_id AS item_id, word FROM ({_REQUEST_TOKENS_SQL})),
scored AS (
  SELECT item_id, article_id,
         round(sum(ln(1 + (n_articles - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean))), 6) AS score
  FROM request JOIN f USING (word) JOIN word USING (word) JOIN article USING (article_id), corpus
  GROUP BY item_id, article_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, article_id) AS INTEGER) AS rank, article_id, score
FROM scored QUALIFY rank <= 10
"""

ARTICLE_PHRASES_SQL = f"""
WITH piece AS (
  SELECT line_id, language, unnest(string_split_regex(lower(text), '[ \\r\\n]')) AS piece,
         generate_subscripts(string_split_regex(lower(text), '[ \\r\\n]'), 1) AS place
  FROM ({TEXT_SCAN_SQL})
),
cleaned AS (
  SELECT line_id, language, place,
    regexp_replace(piece, CASE language WHEN 'English' THEN '[^a-z-]' ELSE '[^a-zåäö-]' END, '', 'g') AS word
  FROM piece
),
pair AS (
  SELECT language, word, lead(word) OVER (PARTITION BY line_id ORDER BY place) AS next_word FROM cleaned
  WHERE word <> '' AND NOT starts_with(word, '-') AND NOT ends_with(word, '-')
    AND ((language = 'English' AND (length(word) > 1 OR word IN ('a', 'i')))
      OR (language = 'Finnish' AND length(word) > 1 AND NOT contains(word, 'wiki')))
),
counted AS (
  SELECT language, word, next_word, count(*) AS o, sum(count(*)) OVER (PARTITION BY language, word) AS r,
         sum(count(*)) OVER (PARTITION BY language, next_word) AS c, sum(count(*)) OVER (PARTITION BY language) AS n
  FROM pair WHERE next_word IS NOT NULL GROUP BY language, word, next_word
),
scored AS (
  SELECT *, 2.0 * (o * ln(o * n / r / c)
    + CASE WHEN r > o THEN (r - o) * ln((r - o) * n / r / (n - c)) ELSE 0 END
    + CASE WHEN c > o THEN (c - o) * ln((c - o) * n / (n - r) / c) ELSE 0 END
    + CASE WHEN n - r - c + o > 0 THEN (n - r - c + o) * ln((n - r - c + o) * n / (n - r) / (n - c)) ELSE 0 END) AS score
  FROM counted WHERE o >= 2 AND o * n > r * c
)
SELECT language, word, next_word, o AS count, score FROM scored WHERE score >= 10.83
"""
