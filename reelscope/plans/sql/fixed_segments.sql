WITH
-- include: valid_frames
, lengths AS (
  SELECT v.media_id, coalesce(v.duration_ms, m.last_pts + 1) AS d
  FROM videos v
  LEFT JOIN (SELECT media_id, max(pts_ms) AS last_pts FROM distinct_frames GROUP BY media_id) m
    ON m.media_id = v.media_id
),
segments AS (
  SELECT media_id, k AS seg_idx, k * 10000 AS start_ms, least((k + 1) * 10000, d) AS end_ms
  FROM (SELECT media_id, d, unnest(range(0, CAST(ceil(d / 10000.0) AS BIGINT))) AS k
        FROM lengths WHERE d IS NOT NULL AND d > 0)
)
SELECT s.media_id, 'seg_' || lpad(CAST(s.seg_idx AS VARCHAR), 4, '0') AS segment_id,
       s.seg_idx, s.start_ms, s.end_ms, count(f.frame_idx) AS n_frames
FROM segments s
LEFT JOIN valid_frames f
  ON f.media_id = s.media_id AND f.pts_ms >= s.start_ms AND f.pts_ms < s.end_ms
GROUP BY ALL
