-- Shared fragment: every annotation row with its media key, parsed times and status.
-- Other files pull it in with the line "-- include: parsed_annotations".
parsed_annotations AS (
  SELECT p.ann_id, p.video_name, p.start_time, p.end_time, p.label, p.annotator,
         p.submitted_at, p.stem, v.media_id, p.start_ms, p.end_ms,
         CASE WHEN p.start_ms IS NULL OR p.end_ms IS NULL THEN 'bad_time'
              WHEN p.start_ms >= p.end_ms THEN 'inverted'
              WHEN v.media_id IS NULL THEN 'unknown_video'
              WHEN p.label IS NULL THEN 'no_label'
              ELSE 'ok' END AS status
  FROM (
    SELECT a.*,
           regexp_replace(
             regexp_replace(a.video_name,
                            '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$',
                            '', 'g'),
             '\.[^.]*$', '') AS stem,
           CASE WHEN regexp_full_match(a.start_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
                THEN (TRY_CAST(split_part(a.start_time, ':', 1) AS BIGINT) * 3600
                      + CAST(split_part(a.start_time, ':', 2) AS BIGINT) * 60
                      + CAST(split_part(a.start_time, ':', 3) AS BIGINT)) * 1000 END AS start_ms,
           CASE WHEN regexp_full_match(a.end_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
                THEN (TRY_CAST(split_part(a.end_time, ':', 1) AS BIGINT) * 3600
                      + CAST(split_part(a.end_time, ':', 2) AS BIGINT) * 60
                      + CAST(split_part(a.end_time, ':', 3) AS BIGINT)) * 1000 END AS end_ms
    FROM annotations a
  ) p
  LEFT JOIN (SELECT DISTINCT media_id FROM videos) v ON v.media_id = p.stem
),
ok_annotations AS (
  SELECT * FROM parsed_annotations WHERE status = 'ok'
)
