WITH
-- include: parsed_annotations
,
-- include: valid_frames
, batches AS (
  SELECT ann_id, media_id, r // 8 AS batch_id
  FROM (SELECT ann_id, media_id, row_number() OVER (ORDER BY ann_id) - 1 AS r FROM ok_annotations)
),
sums AS (SELECT media_id, count(*) AS n, [sum(CAST(embedding[1] AS DOUBLE)), sum(CAST(embedding[2] AS DOUBLE)), sum(CAST(embedding[3] AS DOUBLE)), sum(CAST(embedding[4] AS DOUBLE)), sum(CAST(embedding[5] AS DOUBLE)), sum(CAST(embedding[6] AS DOUBLE)), sum(CAST(embedding[7] AS DOUBLE)), sum(CAST(embedding[8] AS DOUBLE)), sum(CAST(embedding[9] AS DOUBLE)), sum(CAST(embedding[10] AS DOUBLE)), sum(CAST(embedding[11] AS DOUBLE)), sum(CAST(embedding[12] AS DOUBLE)), sum(CAST(embedding[13] AS DOUBLE)), sum(CAST(embedding[14] AS DOUBLE)), sum(CAST(embedding[15] AS DOUBLE)), sum(CAST(embedding[16] AS DOUBLE))] AS sums FROM valid_frames GROUP BY media_id),
padded AS (
  SELECT b.ann_id, b.batch_id, b.media_id,
         max(coalesce(s.n, 0)) OVER (PARTITION BY b.batch_id) AS padded_len
  FROM batches b LEFT JOIN sums s ON s.media_id = b.media_id
)
SELECT b.ann_id, b.batch_id, b.padded_len, [CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[1], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[2], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[3], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[4], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[5], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[6], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[7], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[8], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[9], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[10], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[11], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[12], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[13], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[14], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[15], 0.0) / b.padded_len END, CASE WHEN b.padded_len = 0 THEN 0.0 ELSE coalesce(s.sums[16], 0.0) / b.padded_len END] AS image_vec
FROM padded b LEFT JOIN sums s ON s.media_id = b.media_id
