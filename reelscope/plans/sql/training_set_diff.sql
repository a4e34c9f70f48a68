WITH
-- include: parsed_annotations
, times AS (
  SELECT * FROM (VALUES ('old', TIMESTAMP '2026-03-16'), ('new', TIMESTAMP '2026-06-01')) v(side, t)
), labels AS (
  SELECT side, t, media_id, start_ms, end_ms, label FROM times, ok_annotations WHERE submitted_at::TIMESTAMP <= t
  QUALIFY row_number() OVER (PARTITION BY side, media_id, start_ms ORDER BY submitted_at DESC, ann_id DESC) = 1
), arrived AS (
  SELECT media_id, frame_idx, min(pts_ms) AS pts_ms, min(ingested_at)::TIMESTAMP AS arrived_at FROM frame_vectors
  WHERE len(embedding) = 16 AND list_count(embedding) = 16 GROUP BY media_id, frame_idx
), entries AS (
  SELECT side, l.media_id, start_ms, end_ms, label, count(*) AS frames
  FROM labels l JOIN arrived a ON a.media_id = l.media_id AND pts_ms >= start_ms AND pts_ms < end_ms AND arrived_at <= t GROUP BY ALL
), o AS (SELECT * FROM entries WHERE side = 'old'), n AS (SELECT * FROM entries WHERE side = 'new'),
both_sets AS (
  SELECT coalesce(o.media_id, n.media_id) AS media_id, coalesce(o.start_ms, n.start_ms) AS start_ms,
         CASE WHEN o.media_id IS NULL THEN 'added' WHEN n.media_id IS NULL THEN 'removed' WHEN o.label <> n.label THEN 'label'
              WHEN o.end_ms <> n.end_ms THEN 'end' WHEN o.frames <> n.frames THEN 'frames' END AS change,
         o.label AS old_label, n.label AS new_label, o.end_ms AS old_end_ms, n.end_ms AS new_end_ms,
         o.frames AS old_frames, n.frames AS new_frames
  FROM o FULL JOIN n ON o.media_id = n.media_id AND o.start_ms = n.start_ms
)
SELECT * FROM both_sets WHERE change IS NOT NULL
