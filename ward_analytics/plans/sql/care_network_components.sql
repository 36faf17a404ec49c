WITH RECURSIVE e AS (
  SELECT p1_id AS a, doc_id AS b FROM class1_patient WHERE p1_id IS NOT NULL AND doc_id IS NOT NULL
  UNION ALL
  SELECT p2_id, doc_id FROM attends WHERE p2_id IS NOT NULL AND doc_id IS NOT NULL),
u AS (SELECT a AS x, b AS y FROM e UNION SELECT b, a FROM e),
cc(id, comp) USING KEY (id) AS (
  SELECT x, least(x, min(y)) FROM u GROUP BY x
  UNION
  SELECT n.id, n.comp FROM (
    SELECT u.x AS id, min(c.comp) AS comp FROM u JOIN cc c ON c.id = u.y GROUP BY u.x) n
  JOIN recurring.cc r ON r.id = n.id
  WHERE n.comp < r.comp)
SELECT id, comp AS component FROM cc
