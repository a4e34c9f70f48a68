WITH
-- include: parsed_annotations
, classes AS (
  SELECT label, dense_rank() OVER (ORDER BY label) - 1 AS label_idx, n
  FROM (SELECT label, count(*) AS n FROM ok_annotations GROUP BY label)
)
SELECT o.ann_id, o.label, c.label_idx,
       (SELECT count(*) FROM ok_annotations) * 1.0 / ((SELECT count(*) FROM classes) * c.n) AS weight
FROM ok_annotations o JOIN classes c ON c.label = o.label
