WITH
-- include: parsed_annotations
,
-- include: valid_frames
, segments AS (SELECT DISTINCT media_id, start_ms, end_ms FROM ok_annotations),
located AS (
  SELECT s.media_id, s.start_ms, s.end_ms, f.frame_idx, coalesce(t.text, '') AS text
  FROM segments s
  JOIN distinct_frames f ON f.media_id = s.media_id AND f.pts_ms >= s.start_ms AND f.pts_ms < s.end_ms
  JOIN frame_text t ON t.media_id = f.media_id AND t.frame_file = f.frame_file
),
joined AS (
  SELECT media_id, start_ms, end_ms, string_agg(text, '' ORDER BY frame_idx) AS ocr_text
  FROM located GROUP BY ALL
)
SELECT s.media_id, s.start_ms, s.end_ms, coalesce(j.ocr_text, '') AS ocr_text
FROM segments s
LEFT JOIN joined j ON j.media_id = s.media_id AND j.start_ms = s.start_ms AND j.end_ms = s.end_ms
