WITH
-- include: parsed_annotations
,
-- include: clean_text
,
-- include: ocr_keywords
, flagged AS (
  SELECT o.ann_id, o.label,
         EXISTS (SELECT 1 FROM keyword_moments k
                 WHERE k.media_id = o.media_id AND k.pts_ms >= o.start_ms AND k.pts_ms < o.end_ms) AS hit
  FROM ok_annotations o
)
SELECT label, count(*) AS n, count(*) FILTER (WHERE hit) AS n_with_keyword,
       count(*) FILTER (WHERE hit) * 1.0 / count(*) AS share
FROM flagged GROUP BY label
