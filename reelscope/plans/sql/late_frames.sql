WITH lags AS (
  SELECT f.media_id,
         epoch_us(f.ingested_at) - (epoch_us(v.recorded_at) + f.pts_ms * 1000) AS lag_us
  FROM frame_vectors f JOIN videos v ON v.media_id = f.media_id
)
SELECT media_id, count(*) AS n_late, CAST(floor(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_s
FROM lags WHERE lag_us > CAST(3600000000 AS BIGINT) GROUP BY media_id
