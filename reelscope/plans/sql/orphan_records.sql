WITH
-- include: parsed_annotations
, keys AS (
  SELECT 'frame_vectors' AS source_table, media_id AS media_key FROM frame_vectors
  UNION ALL SELECT 'frame_text', media_id FROM frame_text
  UNION ALL SELECT 'audio_chunks', media_id FROM audio_chunks
  UNION ALL SELECT 'annotations', stem FROM parsed_annotations
)
SELECT source_table, media_key, count(*) AS n_rows
FROM keys
WHERE media_key IS NULL OR media_key = '' OR media_key NOT IN (SELECT media_id FROM videos)
GROUP BY ALL
