WITH stays AS (
  SELECT DISTINCT *, admt_date + to_days(greatest(coalesce(duration, 0), 0)) AS until
  FROM admission WHERE p2_id IS NOT NULL AND admt_date IS NOT NULL),
marked AS (
  SELECT *, max(until) OVER (PARTITION BY p2_id ORDER BY admt_date, admission_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM stays),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR admt_date > before THEN 1 ELSE 0 END)
            OVER (PARTITION BY p2_id ORDER BY admt_date, admission_no) AS episode
  FROM marked)
SELECT p2_id, min(admt_date) AS episode_start, max(until) AS episode_end, count(*) AS n_admissions
FROM numbered GROUP BY p2_id, episode
