WITH
-- include: parsed_annotations
SELECT a.ann_id AS ann_a, b.ann_id AS ann_b, a.media_id, a.label AS label_a, b.label AS label_b,
       least(a.end_ms, b.end_ms) - greatest(a.start_ms, b.start_ms) AS overlap_ms
FROM ok_annotations a
JOIN ok_annotations b
  ON a.media_id = b.media_id AND a.ann_id < b.ann_id
 AND a.start_ms < b.end_ms AND b.start_ms < a.end_ms AND a.label <> b.label
