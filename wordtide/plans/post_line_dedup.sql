-- First delivery of each post file position.
SELECT line_id, source_file, line_no, arrived_at, line FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY arrived_at, line_id) AS rn
  FROM post_lines) WHERE rn = 1
