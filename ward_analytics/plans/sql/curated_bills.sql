WITH bills AS (
  SELECT *, trim(amt_due, ' ') AS d, trim(cashamt, ' ') AS c, trim(insamt, ' ') AS i FROM (SELECT DISTINCT * FROM payment)),
numbers AS (
  SELECT *, CASE WHEN regexp_full_match(d, '-?[0-9]+(\.[0-9]+)?') THEN CAST(d AS DECIMAL(38,2)) END AS due,
    CASE WHEN regexp_full_match(c, '-?[0-9]+(\.[0-9]+)?') THEN CAST(c AS DECIMAL(38,2)) END AS cash,
    CASE WHEN regexp_full_match(i, '-?[0-9]+(\.[0-9]+)?') THEN CAST(i AS DECIMAL(38,2)) END AS insured
  FROM bills)
SELECT tran_id, paydate, p1_id, due, cash, insured, due - cash - insured AS open_amount,
  (SELECT provider FROM insurance WHERE insurance.insid = n.insid) AS provider,
  nullif(concat_ws(',',
    CASE WHEN (d IS NOT NULL AND due IS NULL) OR (c IS NOT NULL AND cash IS NULL) OR (i IS NOT NULL AND insured IS NULL) THEN 'amount' END,
    CASE WHEN c_flag IS NULL OR i_flag IS NULL THEN 'flag' END,
    CASE WHEN p1_id IS NOT NULL AND p1_id NOT IN (SELECT p1_id FROM class1_patient) THEN 'patient' END), '') AS rejected_for
FROM numbers n
