SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type
FROM (VALUES
  ('payment', 1, 'tran_id', 'string'),
  ('payment', 2, 'paydate', 'timestamp_ntz'),
  ('payment', 3, 'amt_due', 'string'),
  ('payment', 4, 'c_flag', 'int'),
  ('payment', 5, 'i_flag', 'int'),
  ('payment', 6, 'cashamt', 'string'),
  ('payment', 7, 'insid', 'string'),
  ('payment', 8, 'coverage', 'string'),
  ('payment', 9, 'insamt', 'string'),
  ('payment', 10, 'p1_id', 'string'),
  ('payment', 11, 'checked_at', 'timestamp_ntz'),
  ('record_info', 1, 'record_no', 'bigint'),
  ('record_info', 2, 'rdate', 'timestamp_ntz'),
  ('record_info', 3, 'descp', 'string'),
  ('record_info', 4, 'p1_id', 'string')
) AS t(table_name, position, column_name, data_type)
