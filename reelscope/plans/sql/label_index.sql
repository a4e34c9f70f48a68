WITH
-- include: parsed_annotations
SELECT label, dense_rank() OVER (ORDER BY label) - 1 AS label_idx, n
FROM (SELECT label, count(*) AS n FROM ok_annotations GROUP BY label)
