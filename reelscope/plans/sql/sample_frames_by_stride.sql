WITH
-- include: valid_frames
, strides AS (
  SELECT media_id,
         CASE WHEN fps IS NULL OR fps = 0 THEN 1
              ELSE greatest(CAST(floor(fps / 1.0) AS BIGINT), 1) END AS stride
  FROM videos
)
SELECT f.media_id, f.frame_idx, f.frame_idx // s.stride AS new_idx, f.pts_ms, s.stride
FROM distinct_frames f JOIN strides s ON s.media_id = f.media_id
WHERE f.frame_idx % s.stride = 0
