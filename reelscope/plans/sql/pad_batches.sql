WITH
-- include: parsed_annotations
,
-- include: valid_frames
, batches AS (
  SELECT ann_id, media_id, r // 8 AS batch_id
  FROM (SELECT ann_id, media_id, row_number() OVER (ORDER BY ann_id) - 1 AS r FROM ok_annotations)
),
lengths AS (SELECT media_id, count(*) AS n FROM valid_frames GROUP BY media_id),
rows_ AS (
  SELECT b.ann_id, b.batch_id, coalesce(l.n, 0) AS n_real
  FROM batches b LEFT JOIN lengths l ON l.media_id = b.media_id
)
SELECT ann_id, batch_id, n_real, max(n_real) OVER (PARTITION BY batch_id) AS padded_len,
       max(n_real) OVER (PARTITION BY batch_id) - n_real AS n_pad
FROM rows_
