WITH
-- include: parsed_annotations
SELECT annotator, status, count(*) AS n,
       count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY annotator) AS share
FROM parsed_annotations GROUP BY annotator, status
