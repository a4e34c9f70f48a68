WITH
-- include: parsed_annotations
SELECT ann_id, (r // 8) AS batch_id, (r % 8) AS slot
FROM (SELECT ann_id, row_number() OVER (ORDER BY ann_id) - 1 AS r FROM ok_annotations)
