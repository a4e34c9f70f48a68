WITH
-- include: valid_frames
SELECT media_id, count(*) AS n, min(frame_idx) AS first_idx, max(frame_idx) AS last_idx,
       list(embedding ORDER BY frame_idx) AS seq
FROM valid_frames GROUP BY media_id
