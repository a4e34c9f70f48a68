WITH frames AS (SELECT media_id, max(pts_ms) AS last_pts_ms FROM frame_vectors GROUP BY media_id),
chunks AS (
  SELECT media_id, any_value(sample_rate) AS sample_rate,
         max(first_sample + octet_length(pcm) // (2 * channels)) AS end_frame
  FROM (SELECT DISTINCT media_id, chunk_idx, sample_rate, channels, first_sample, pcm FROM audio_chunks)
  GROUP BY media_id
),
audio AS (SELECT media_id, CAST(floor(end_frame * 1000.0 / sample_rate) AS BIGINT) AS audio_ms FROM chunks),
flags AS (
  SELECT v.media_id, f.last_pts_ms, a.audio_ms,
         v.duration_ms IS NULL AS no_duration,
         coalesce(v.fps IS NULL OR v.fps <= 0, true) AS bad_fps,
         coalesce(f.last_pts_ms >= v.duration_ms, false) AS frames_past_end,
         coalesce(a.audio_ms > v.duration_ms + 1000, false) AS audio_past_end,
         f.media_id IS NULL AS missing_frames
  FROM videos v
  LEFT JOIN frames f ON f.media_id = v.media_id
  LEFT JOIN audio a ON a.media_id = v.media_id
)
SELECT *, NOT (no_duration OR bad_fps OR frames_past_end OR audio_past_end OR missing_frames) AS ok
FROM flags
