SELECT media_id, frame_idx, any_value(pts_ms) AS pts_ms, any_value(frame_file) AS frame_file,
       any_value(embedding) AS embedding, min(ingested_at) AT TIME ZONE 'UTC' AS ingested_at
FROM frame_vectors
WHERE len(embedding) = 16 AND len(list_filter(embedding, lambda x: x IS NOT NULL)) = 16
GROUP BY media_id, frame_idx
