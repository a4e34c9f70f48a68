-- Shared fragment: frames once per (media_id, frame_idx), and those whose
-- embedding has exactly 16 non-null values.
distinct_frames AS (
  SELECT media_id, frame_idx, any_value(pts_ms) AS pts_ms, any_value(frame_file) AS frame_file,
         any_value(embedding) AS embedding
  FROM frame_vectors GROUP BY media_id, frame_idx
),
valid_frames AS (
  SELECT * FROM distinct_frames
  WHERE len(embedding) = 16 AND len(list_filter(embedding, lambda x: x IS NOT NULL)) = 16
)
