"""Reference SQL (DuckDB dialect) for the hierarchy and ingest operators.

The tree constants walk the forest top-down with a recursive CTE (the Spark
operators use pointer doubling) and number the outline with a global sort on
the path of ``ord`` values (the Spark operator sums the lines above a node).
"""

_LINKED = """
first AS (
  SELECT id, name, length, parent_id AS raw_parent, ord FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ord, name, length, parent_id NULLS FIRST) AS rn
    FROM chapters) WHERE rn = 1
),
linked AS (
  SELECT f.id, f.name, f.length, p.id AS parent_id, f.ord
  FROM first f LEFT JOIN first p ON f.raw_parent = p.id
)"""

_WALK = f"""RECURSIVE {_LINKED},
walk AS (
  SELECT id, name, length, parent_id, ord, id AS root_id, 0 AS depth, [id] AS path, [{{'o': ord, 'i': id}}] AS ord_path
  FROM linked WHERE parent_id IS NULL
  UNION ALL
  SELECT c.id, c.name, c.length, c.parent_id, c.ord, w.root_id, w.depth + 1,
         list_append(w.path, c.id), list_append(w.ord_path, {{'o': c.ord, 'i': c.id}})
  FROM walk w JOIN linked c ON c.parent_id = w.id
),
pairs AS (
  SELECT w.path[i] AS ancestor_id, w.id, w.depth + 1 - i AS distance, w.length
  FROM walk w, range(1, w.depth + 2) t(i)
)"""

TREE_DUPLICATES_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS occurrences, min(ord) AS first_ord
FROM chapters GROUP BY id HAVING count(*) >= 2
"""

TREE_LINK_SQL = f"""
WITH {_LINKED}
SELECT id, name, length, parent_id, ord FROM linked
"""

TREE_LOOKUP_SQL = f"""
WITH {_LINKED},
req AS (SELECT DISTINCT parent_id AS id FROM chapters WHERE parent_id IS NOT NULL AND parent_id <> '')
SELECT r.id, f.id IS NOT NULL AS found, f.name, f.length
FROM req r LEFT JOIN first f ON f.id = r.id
"""

TREE_IDS_SQL = f"""
WITH {_LINKED}
SELECT name, id, CAST((SELECT count(*) FROM linked) AS BIGINT) AS n_nodes
FROM (SELECT name, id, row_number() OVER (PARTITION BY name ORDER BY ord, id) AS rn FROM linked)
WHERE rn = 1
"""

TREE_OPEN_ALL_SQL = f"""
WITH {_LINKED}
SELECT id, true AS is_open FROM linked
"""

TREE_PATHS_SQL = f"""
WITH {_WALK}
SELECT id, root_id, CAST(depth AS INTEGER) AS depth, path FROM walk
"""

TREE_CYCLES_SQL = f"""
WITH {_WALK},
stuck AS (SELECT * FROM linked WHERE id NOT IN (SELECT id FROM walk)),
up AS (
  SELECT id AS start, parent_id AS cur, 1 AS steps FROM stuck
  UNION ALL
  SELECT u.start, l.parent_id, u.steps + 1 FROM up u JOIN stuck l ON l.id = u.cur
  WHERE u.steps <= (SELECT count(*) FROM stuck)
)
SELECT s.id, EXISTS (SELECT 1 FROM up WHERE up.start = s.id AND up.cur = s.id) AS on_cycle
FROM stuck s
"""

TREE_CLOSURE_SQL = f"""
WITH {_WALK}
SELECT ancestor_id, id, CAST(distance AS INTEGER) AS distance FROM pairs
"""

TREE_ANCESTORS_SQL = f"""
WITH {_WALK},
near AS (SELECT * FROM pairs WHERE distance BETWEEN 1 AND 3)
SELECT id, ancestor_id, CAST(distance AS INTEGER) AS distance,
       CAST(count(*) OVER (PARTITION BY id) AS BIGINT) AS n
FROM near
"""

TREE_DESCENDANTS_SQL = f"""
WITH {_WALK},
near AS (SELECT * FROM pairs WHERE distance BETWEEN 1 AND 2)
SELECT ancestor_id AS id, id AS descendant_id, CAST(distance AS INTEGER) AS distance,
       CAST(count(*) OVER (PARTITION BY ancestor_id) AS BIGINT) AS n
FROM near
"""

TREE_DESCENDANTS_AS_CODED_SQL = f"""
WITH {_WALK},
near AS (
  SELECT p.* FROM pairs p JOIN walk d ON d.id = p.id
  WHERE p.distance >= 1 AND d.depth <= 2
)
SELECT ancestor_id AS id, id AS descendant_id, CAST(distance AS INTEGER) AS distance,
       CAST(count(*) OVER (PARTITION BY ancestor_id) AS BIGINT) AS n
FROM near
"""

TREE_TOTAL_LENGTH_SQL = f"""
WITH {_WALK}
SELECT ancestor_id AS id, CAST(sum(length) AS BIGINT) AS total_length FROM pairs GROUP BY ancestor_id
"""

TREE_LONGEST_SQL = f"""
WITH {_WALK},
ranked AS (
  SELECT ancestor_id, id, length,
         row_number() OVER (PARTITION BY ancestor_id ORDER BY length DESC, id DESC) AS rn
  FROM pairs
)
SELECT ancestor_id AS id, id AS longest_id, length, ancestor_id = id AS is_self FROM ranked WHERE rn = 1
"""

TREE_SHORTEST_SQL = f"""
WITH {_WALK},
ranked AS (
  SELECT ancestor_id, id, length,
         row_number() OVER (PARTITION BY ancestor_id ORDER BY length ASC, id ASC) AS rn
  FROM pairs
)
SELECT ancestor_id AS id, id AS shortest_id, length, ancestor_id = id AS is_self FROM ranked WHERE rn = 1
"""

TREE_SIBLINGS_SQL = f"""
WITH {_WALK}
SELECT a.id, b.id AS sibling_id, b.ord AS sibling_ord,
       CAST(count(*) OVER (PARTITION BY a.id) AS BIGINT) AS n
FROM walk a JOIN walk b ON a.parent_id = b.parent_id AND a.id <> b.id
"""

TREE_CONTENTS_SQL = f"""
WITH {_WALK},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY ord, id) AS sibling_no,
         row_number() OVER (ORDER BY ord_path) AS position
  FROM walk
)
SELECT id, CAST(position AS BIGINT) AS position, CAST(depth AS INTEGER) AS depth,
       CAST(sibling_no AS INTEGER) AS sibling_no,
       '-' || repeat(' ', 1 + 2 * depth) || sibling_no || '. ' || name || ' ( ' || length || ' )' AS line
FROM numbered
"""

TREE_CLOSE_SQL = f"""
WITH {_WALK}
SELECT w.id, NOT EXISTS (
  SELECT 1 FROM pairs p JOIN walk t ON t.id = p.ancestor_id
  WHERE p.id = w.id AND starts_with(t.name, 'Appendix')) AS is_open
FROM walk w
"""

TREE_OPEN_SQL = f"""
WITH {_WALK}
SELECT w.id,
  starts_with(w.name, 'Appendix')
  OR coalesce(w.parent_id IN (SELECT id FROM walk WHERE starts_with(name, 'Appendix'))
      AND NOT EXISTS (SELECT 1 FROM walk c WHERE c.parent_id = w.id), false) AS is_open
FROM walk w
"""

_TOC_PARSED = """
parsed AS (
  SELECT file_name, line_no, value, fields,
    CASE WHEN regexp_matches(fields[3], '^\\s*[+-]?[0-9]+')
         THEN TRY_CAST(regexp_extract(fields[3], '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS len
  FROM (
    SELECT file_name, line_no, value,
      list_transform(
        regexp_extract_all(value || CASE WHEN (length(value) - length(replace(value, '"', ''))) % 2 = 1
                                         THEN '"' ELSE '' END || ';',
                           '((?:[^;"]|"[^"]*")*);', 1),
        lambda x: replace(x, '"', '')) AS fields
    FROM toc_lines WHERE value <> '' AND NOT starts_with(value, '#')
  )
),
checked AS (
  SELECT *, CASE
    WHEN len(fields) <> 4 THEN 'expected 4 fields'
    WHEN regexp_full_match(fields[1], ' *') THEN 'empty id'
    WHEN regexp_full_match(fields[2], ' *') THEN 'empty name'
    WHEN len IS NULL THEN 'length is not a 32-bit integer'
    WHEN len = -1 THEN 'length is -1'
  END AS reason
  FROM parsed
)"""

TREE_INGEST_SQL = f"""
WITH {_TOC_PARSED}
SELECT file_name, line_no, fields[1] AS id, fields[2] AS name, len AS length,
       CASE WHEN fields[4] <> '' THEN fields[4] END AS parent_id
FROM checked WHERE reason IS NULL
"""

TREE_REJECTS_SQL = f"""
WITH {_TOC_PARSED}
SELECT file_name, line_no, value AS line, reason FROM checked WHERE reason IS NOT NULL
"""

TOC_LOAD_SQL = f"""
WITH {_TOC_PARSED},
acc AS (
  SELECT file_name, line_no, fields[1] AS id, fields[2] AS name, len AS length,
         CASE WHEN fields[4] <> '' THEN fields[4] END AS parent_ref
  FROM checked WHERE reason IS NULL
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, id ORDER BY line_no) AS rn FROM acc)
  WHERE rn = 1
)
SELECT a.file_name, a.id, a.name, a.length, b.id AS parent_id, a.line_no AS ord
FROM firsts a LEFT JOIN firsts b ON b.file_name = a.file_name AND b.id = a.parent_ref
"""

TREE_CONTENTS_CLOSED_SQL = f"""
WITH {_WALK},
targets AS (SELECT id FROM walk WHERE starts_with(name, 'Appendix')),
closed AS (SELECT DISTINCT p.id FROM pairs p JOIN targets t ON t.id = p.ancestor_id),
hidden AS (SELECT DISTINCT p.id FROM pairs p JOIN targets t ON t.id = p.ancestor_id WHERE p.distance >= 1),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY ord, id) AS sibling_no FROM walk
),
visible AS (
  SELECT *, row_number() OVER (ORDER BY ord_path) AS position FROM numbered
  WHERE id NOT IN (SELECT id FROM hidden)
)
SELECT id, CAST(position AS BIGINT) AS position, CAST(depth AS INTEGER) AS depth,
       CAST(sibling_no AS INTEGER) AS sibling_no,
       CASE WHEN id IN (SELECT id FROM closed) THEN '+' ELSE '-' END
         || repeat(' ', 1 + 2 * depth) || sibling_no || '. ' || name || ' ( ' || length || ' )' AS line
FROM visible
"""

_VISIBLE = """
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY ord, id) AS sibling_no FROM walk
),
hidden AS (SELECT DISTINCT p.id FROM pairs p JOIN closed c ON c.id = p.ancestor_id WHERE p.distance >= 1),
visible AS (
  SELECT *, row_number() OVER (ORDER BY ord_path) AS position FROM numbered
  WHERE id NOT IN (SELECT id FROM hidden)
)
SELECT id, CAST(position AS BIGINT) AS position, CAST(depth AS INTEGER) AS depth,
       CAST(sibling_no AS INTEGER) AS sibling_no,
       CASE WHEN id IN (SELECT id FROM closed) THEN '+' ELSE '-' END
         || repeat(' ', 1 + 2 * depth) || sibling_no || '. ' || name || ' ( ' || length || ' )' AS line
FROM visible
"""

TREE_CONTENTS_STATE_SQL = f"""
WITH {_WALK},
closed AS (SELECT DISTINCT id FROM chapter_states WHERE NOT is_open),
{_VISIBLE}
"""

TREE_CONTENTS_OVERVIEW_SQL = f"""
WITH {_WALK},
closed AS (SELECT id FROM walk w WHERE depth > 1 OR depth = 1 AND id IN (SELECT parent_id FROM walk)),
{_VISIBLE}
"""

TREE_CHAPTER_REPORT_SQL = f"""
WITH {_WALK},
asked AS (SELECT DISTINCT id FROM chapter_states WHERE NOT is_open),
below AS (
  SELECT p.ancestor_id AS id, count(*) - 1 AS n_descendants, CAST(sum(p.length) AS BIGINT) AS total_length,
         max({{'l': p.length, 'i': p.id}}).i AS longest_id, min({{'l': p.length, 'i': p.id}}).i AS shortest_id
  FROM pairs p GROUP BY p.ancestor_id
)
SELECT a.id, w.id IS NOT NULL AS found, w.parent_id, CAST(w.depth AS INTEGER) AS depth,
       CASE WHEN w.id IS NOT NULL
            THEN (SELECT count(*) FROM walk s WHERE s.parent_id = w.parent_id AND s.id <> w.id) END AS n_siblings,
       b.n_descendants, b.total_length, b.longest_id, b.shortest_id
FROM asked a LEFT JOIN walk w ON w.id = a.id LEFT JOIN below b ON b.id = a.id
"""

TOC_OUTLINE_SQL = f"""
WITH RECURSIVE chapter AS ({TOC_LOAD_SQL}),
walk AS (
  SELECT file_name, id, name, length, parent_id, ord, 0 AS depth, [ord] AS ords FROM chapter WHERE parent_id IS NULL
  UNION ALL
  SELECT c.file_name, c.id, c.name, c.length, c.parent_id, c.ord, w.depth + 1, list_append(w.ords, c.ord)
  FROM walk w JOIN chapter c ON c.file_name = w.file_name AND c.parent_id = w.id
)
SELECT file_name, id, row_number() OVER (PARTITION BY file_name ORDER BY ords) AS position,
       CAST(depth AS INTEGER) AS depth,
       '-' || repeat(' ', 1 + 2 * depth)
         || row_number() OVER (PARTITION BY file_name, parent_id ORDER BY ord)
         || '. ' || name || ' ( ' || length || ' )' AS line
FROM walk
"""

TOC_REPEATED_PARTS_SQL = f"""
WITH RECURSIVE chapter AS ({TOC_LOAD_SQL}),
walk AS (
  SELECT file_name, id, name, ord, [ord] AS ords FROM chapter WHERE parent_id IS NULL
  UNION ALL
  SELECT c.file_name, c.id, c.name, c.ord, list_append(w.ords, c.ord)
  FROM walk w JOIN chapter c ON c.file_name = w.file_name AND c.parent_id = w.id
),
part AS (
  SELECT t.file_name, t.id, t.ord, any_value(t.ords) AS ords, count(*) AS n_chapters,
         list((len(w.ords) - len(t.ords), w.name) ORDER BY w.ords) AS lines
  FROM walk t JOIN walk w ON w.file_name = t.file_name AND w.ords[1:len(t.ords)] = t.ords
  GROUP BY t.file_name, t.id, t.ord
),
shared AS (
  SELECT lines, count(DISTINCT file_name) AS n_files, min((file_name, ord, id)) AS first
  FROM part WHERE n_chapters > 1 GROUP BY lines HAVING count(DISTINCT file_name) > 1
),
repeated AS (SELECT * FROM part JOIN shared USING (lines))
SELECT r.file_name, r.id, r.n_chapters, r.n_files, r.first[1] AS first_file_name, r.first[3] AS first_id
FROM repeated r
WHERE NOT EXISTS (
  SELECT 1 FROM repeated o WHERE o.file_name = r.file_name AND o.ords = r.ords[1:len(r.ords) - 1]
)
"""
