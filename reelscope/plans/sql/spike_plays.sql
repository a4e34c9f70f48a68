WITH RECURSIVE
said AS (
  SELECT t.media_id, f.pts_ms, bool_or(regexp_matches(lower(t.text), '(^|[^\p{L}\p{N}_])planted($|[^\p{L}\p{N}_])')) AS planted,
         bool_or(regexp_matches(lower(t.text), '(^|[^\p{L}\p{N}_])defused($|[^\p{L}\p{N}_])')) AS defused
  FROM frame_text t
  JOIN (SELECT media_id, frame_file, min(pts_ms) AS pts_ms FROM frame_vectors GROUP BY ALL) f USING (media_id, frame_file)
  GROUP BY t.media_id, f.pts_ms
), plantings AS (
  SELECT p.media_id, p.pts_ms AS start_ms, min(d.pts_ms) AS ended
  FROM said p LEFT JOIN said d ON d.media_id = p.media_id AND d.defused AND d.pts_ms > p.pts_ms AND d.pts_ms <= p.pts_ms + 45000
  WHERE p.planted GROUP BY ALL
), plays AS (
  SELECT media_id, 1 AS play_no, min(start_ms) AS start_ms FROM plantings GROUP BY media_id
  UNION ALL
  SELECT y.media_id, y.play_no + 1, (
    SELECT min(q.start_ms) FROM plantings q WHERE q.media_id = y.media_id AND q.start_ms > coalesce(p.ended, p.start_ms + 45000))
  FROM plays y JOIN plantings p ON p.media_id = y.media_id AND p.start_ms = y.start_ms
)
SELECT y.media_id, y.play_no::BIGINT AS play_no, y.start_ms, coalesce(p.ended, p.start_ms + 45000) AS end_ms, p.ended IS NOT NULL AS defused
FROM plays y JOIN plantings p ON p.media_id = y.media_id AND p.start_ms = y.start_ms
