WITH
-- include: parsed_annotations
, clipped AS (
  SELECT o.media_id, greatest(o.start_ms, 0) AS s, least(o.end_ms, v.duration_ms) AS e
  FROM ok_annotations o JOIN videos v ON v.media_id = o.media_id
  WHERE v.duration_ms IS NOT NULL
),
runs AS (
  SELECT *, max(e) OVER (PARTITION BY media_id ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM clipped WHERE e > s
),
islands AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY media_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island
  FROM runs
),
covered AS (
  SELECT media_id, CAST(sum(len) AS BIGINT) AS covered_ms FROM (
    SELECT media_id, island, max(e) - min(s) AS len FROM islands GROUP BY ALL) GROUP BY media_id
),
counts AS (SELECT media_id, count(*) AS n FROM ok_annotations GROUP BY media_id)
SELECT v.media_id, v.duration_ms, coalesce(c.n, 0) AS n_ranges, coalesce(cv.covered_ms, 0) AS covered_ms,
       CASE WHEN v.duration_ms = 0 THEN 0.0 ELSE coalesce(cv.covered_ms, 0) / v.duration_ms END AS share
FROM videos v
LEFT JOIN counts c ON c.media_id = v.media_id
LEFT JOIN covered cv ON cv.media_id = v.media_id
WHERE v.duration_ms IS NOT NULL
