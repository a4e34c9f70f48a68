WITH
-- include: parsed_annotations
, paths AS (
  SELECT 'segments/' || label || '/' || media_id || '_' || replace(start_time, ':', '-') || '.webm' AS path,
         ann_id, media_id, start_ms, end_ms, label
  FROM ok_annotations
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY ann_id) AS rn FROM paths)
  WHERE rn = 1
)
SELECT path, ann_id, media_id, start_ms, end_ms, label FROM firsts
WHERE path NOT IN (SELECT path FROM media_files)
