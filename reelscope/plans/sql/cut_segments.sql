WITH
-- include: parsed_annotations
,
-- include: valid_frames
, segments AS (
  SELECT DISTINCT media_id, start_ms, end_ms, label FROM ok_annotations
)
SELECT s.media_id || '_' || printf('%d-%02d-%02d', s.start_ms // 3600000,
                                   (s.start_ms // 60000) % 60, (s.start_ms // 1000) % 60) AS segment_id,
       s.media_id, s.start_ms, s.end_ms, s.label, f.frame_idx, f.pts_ms,
       f.pts_ms - s.start_ms AS rel_ms
FROM segments s
JOIN distinct_frames f
  ON f.media_id = s.media_id AND f.pts_ms >= s.start_ms AND f.pts_ms < s.end_ms
