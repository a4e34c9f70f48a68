WITH
-- include: parsed_annotations
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY media_id, start_ms ORDER BY submitted_at DESC, ann_id DESC) AS rn,
         count(*) OVER (PARTITION BY media_id, start_ms) AS versions
  FROM ok_annotations
),
variants AS (
  SELECT media_id, start_ms, count(DISTINCT (end_ms, label)) AS v FROM ok_annotations GROUP BY ALL
)
SELECT r.media_id, r.start_ms, r.end_ms, r.label, r.ann_id, r.versions, v.v > 1 AS conflict
FROM ranked r JOIN variants v ON v.media_id = r.media_id AND v.start_ms = r.start_ms
WHERE r.rn = 1
