-- Shared fragment: frames whose text holds a highlight keyword, with their time.
-- Needs cleaned_text before it.
keyword_moments AS (
  SELECT k.media_id, k.frame_file, f.pts_ms, k.keyword
  FROM (
    SELECT media_id, frame_file,
           list_filter(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}'),
                       lambda t: t IN ('ace', 'clutch', 'x2', 'x3', 'x4'))[1] AS keyword
    FROM cleaned_text
  ) k
  JOIN (SELECT DISTINCT media_id, frame_file, pts_ms FROM frame_vectors) f
    ON f.media_id = k.media_id AND f.frame_file = k.frame_file
  WHERE k.keyword IS NOT NULL
)
