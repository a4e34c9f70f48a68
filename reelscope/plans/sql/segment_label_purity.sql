WITH
-- include: parsed_annotations
,
-- include: valid_frames
, lengths AS (
  SELECT v.media_id, coalesce(v.duration_ms, m.last_pts + 1) AS d
  FROM videos v
  LEFT JOIN (SELECT media_id, max(pts_ms) AS last_pts FROM distinct_frames GROUP BY media_id) m
    ON m.media_id = v.media_id
),
segments AS (
  SELECT media_id, k AS seg_idx, k * 10000 AS start_ms, least((k + 1) * 10000, d) AS end_ms
  FROM (SELECT media_id, d, unnest(range(0, CAST(ceil(d / 10000.0) AS BIGINT))) AS k
        FROM lengths WHERE d IS NOT NULL AND d > 0)
),
pieces AS (
  SELECT s.media_id, s.seg_idx, s.start_ms, s.end_ms, o.label,
         greatest(o.start_ms, s.start_ms) AS ps, least(o.end_ms, s.end_ms) AS pe
  FROM (SELECT DISTINCT media_id, label, start_ms, end_ms FROM ok_annotations) o
  JOIN segments s ON s.media_id = o.media_id AND o.start_ms < s.end_ms AND o.end_ms > s.start_ms
),
runs AS (
  SELECT *, max(pe) OVER (PARTITION BY media_id, seg_idx, label ORDER BY ps, pe
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM pieces
),
islands AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR ps > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY media_id, seg_idx, label ORDER BY ps, pe ROWS UNBOUNDED PRECEDING) AS island
  FROM runs
),
merged AS (
  SELECT media_id, seg_idx, start_ms, end_ms, label, island, max(pe) - min(ps) AS len
  FROM islands GROUP BY ALL
)
SELECT media_id, 'seg_' || lpad(CAST(seg_idx AS VARCHAR), 4, '0') AS segment_id, seg_idx, start_ms, end_ms,
       label, CAST(sum(len) AS BIGINT) AS covered_ms, sum(len) * 1.0 / (end_ms - start_ms) AS share
FROM merged GROUP BY media_id, seg_idx, start_ms, end_ms, label
