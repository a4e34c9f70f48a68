WITH
-- include: parsed_annotations
, moments AS (
  SELECT media_id, start_ms, submitted_at, arg_max(end_ms, ann_id) AS end_ms,
         arg_max(coalesce(label, chr(0)), ann_id) AS label
  FROM ok_annotations GROUP BY ALL
), versions AS (
  SELECT * FROM moments
  WINDOW w AS (PARTITION BY media_id, start_ms ORDER BY submitted_at)
  QUALIFY lag(end_ms) OVER w IS DISTINCT FROM end_ms OR lag(label) OVER w IS DISTINCT FROM label
)
SELECT media_id, start_ms, end_ms, nullif(label, chr(0)) AS label, submitted_at AS valid_from,
       lead(submitted_at) OVER (PARTITION BY media_id, start_ms ORDER BY submitted_at) AS valid_to
FROM versions
