WITH
-- include: parsed_annotations
,
-- include: clean_text
,
-- include: tfidf_terms
, counts AS (SELECT ann_id, term, count(*) AS c FROM doc_terms GROUP BY ALL),
cells AS (
  SELECT d.ann_id, v.term_idx, coalesce(c.c, 0) * v.idf AS w
  FROM documents d CROSS JOIN vocabulary v
  LEFT JOIN counts c ON c.ann_id = d.ann_id AND c.term = v.term
),
norms AS (SELECT ann_id, sqrt(sum(w * w)) AS norm FROM cells GROUP BY ann_id),
vectors AS (
  SELECT c.ann_id, list(CASE WHEN n.norm > 0 THEN c.w / n.norm ELSE 0.0 END ORDER BY c.term_idx) AS vec
  FROM cells c JOIN norms n ON n.ann_id = c.ann_id GROUP BY c.ann_id
)
SELECT d.ann_id, coalesce(v.vec, list_transform(range(100), lambda x: 0.0)) AS vec
FROM documents d LEFT JOIN vectors v ON v.ann_id = d.ann_id
