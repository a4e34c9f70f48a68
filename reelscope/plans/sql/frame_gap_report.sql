WITH
-- include: valid_frames
, ordered AS (
  SELECT media_id, frame_idx, pts_ms,
         lead(frame_idx) OVER w AS next_idx, lead(pts_ms) OVER w AS next_ms
  FROM distinct_frames
  WINDOW w AS (PARTITION BY media_id ORDER BY pts_ms, frame_idx)
)
SELECT media_id, frame_idx AS from_idx, next_idx AS to_idx, pts_ms AS from_ms, next_ms AS to_ms,
       next_ms - pts_ms AS gap_ms
FROM ordered WHERE next_ms - pts_ms > 2000
