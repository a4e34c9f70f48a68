WITH
-- include: valid_frames
, slotted AS (
  SELECT media_id, frame_idx, pts_ms, CAST(floor(pts_ms * 1.0 / 1000 + 0.5) AS BIGINT) AS slot
  FROM distinct_frames
),
occupied AS (
  SELECT media_id, slot, frame_idx FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id, slot ORDER BY pts_ms DESC, frame_idx DESC) AS rn
    FROM slotted) WHERE rn = 1
),
grid AS (
  SELECT media_id, unnest(range(min(slot), max(slot) + 1)) AS slot FROM occupied GROUP BY media_id
)
SELECT g.media_id, g.slot, CAST(floor(g.slot * 1000.0 / 1) AS BIGINT) AS t_ms,
       last_value(o.frame_idx IGNORE NULLS) OVER (PARTITION BY g.media_id ORDER BY g.slot
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS frame_idx,
       o.frame_idx IS NULL AS repeated
FROM grid g LEFT JOIN occupied o ON o.media_id = g.media_id AND o.slot = g.slot
