WITH firsts AS (
  SELECT media_id, frame_idx, min(ingested_at) AT TIME ZONE 'UTC' AS first_at
  FROM frame_vectors GROUP BY media_id, frame_idx
)
SELECT media_id, date_trunc('minute', first_at) AS minute, count(*) AS n_frames
FROM firsts GROUP BY ALL
