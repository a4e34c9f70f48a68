WITH
-- include: parsed_annotations
, keyed AS (
  SELECT ann_id, end_time, label, stem || '_' || replace(start_time, ':', '-') AS segment_id
  FROM ok_annotations
)
SELECT k.ann_id, k.segment_id, k.segment_id || '-' || replace(k.end_time, ':', '-') AS range_key,
       c.variants > 1 AS key_conflict
FROM keyed k
JOIN (SELECT segment_id, count(DISTINCT (end_time, label)) AS variants FROM keyed GROUP BY segment_id) c
  ON c.segment_id = k.segment_id
