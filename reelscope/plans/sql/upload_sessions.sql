WITH ordered AS (
  SELECT uploader, media_id, duration_ms, uploaded_at AT TIME ZONE 'UTC' AS up_at,
         lag(uploaded_at AT TIME ZONE 'UTC') OVER (PARTITION BY uploader ORDER BY uploaded_at, media_id) AS prev_up_at
  FROM videos
),
numbered AS (
  SELECT *, CAST(sum(CASE WHEN prev_up_at IS NULL OR up_at - prev_up_at > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY uploader ORDER BY up_at, media_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS session_no
  FROM ordered
)
SELECT uploader, session_no, min(up_at) AS session_start, max(up_at) AS session_end, count(*) AS n_videos,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_ms
FROM numbered GROUP BY uploader, session_no
