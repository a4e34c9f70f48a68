WITH
-- include: parsed_annotations
,
-- include: valid_frames
, frames AS (SELECT media_id, count(*) AS n FROM distinct_frames GROUP BY media_id),
valid AS (SELECT media_id, count(*) AS n FROM valid_frames GROUP BY media_id),
texts AS (SELECT media_id, count(*) AS n FROM frame_text GROUP BY media_id),
audio AS (SELECT media_id, count(DISTINCT chunk_idx) AS n FROM audio_chunks GROUP BY media_id),
labelled AS (SELECT media_id, count(*) AS n FROM ok_annotations GROUP BY media_id)
SELECT v.media_id, coalesce(f.n, 0) AS n_frames, coalesce(vf.n, 0) AS n_valid_frames,
       coalesce(t.n, 0) AS n_texts, coalesce(a.n, 0) AS n_audio_chunks,
       coalesce(l.n, 0) AS n_ok_annotations,
       coalesce(vf.n, 0) > 0 AND coalesce(a.n, 0) > 0 AND coalesce(t.n, 0) > 0 AS trainable
FROM videos v
LEFT JOIN frames f ON f.media_id = v.media_id
LEFT JOIN valid vf ON vf.media_id = v.media_id
LEFT JOIN texts t ON t.media_id = v.media_id
LEFT JOIN audio a ON a.media_id = v.media_id
LEFT JOIN labelled l ON l.media_id = v.media_id
