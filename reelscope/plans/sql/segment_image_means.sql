WITH
-- include: parsed_annotations
,
-- include: valid_frames
, segments AS (SELECT DISTINCT media_id, start_ms, end_ms FROM ok_annotations)
SELECT s.media_id, s.start_ms, s.end_ms, count(*) AS n_frames,
       [avg(CAST(f.embedding[1] AS DOUBLE)), avg(CAST(f.embedding[2] AS DOUBLE)), avg(CAST(f.embedding[3] AS DOUBLE)), avg(CAST(f.embedding[4] AS DOUBLE)), avg(CAST(f.embedding[5] AS DOUBLE)), avg(CAST(f.embedding[6] AS DOUBLE)), avg(CAST(f.embedding[7] AS DOUBLE)), avg(CAST(f.embedding[8] AS DOUBLE)), avg(CAST(f.embedding[9] AS DOUBLE)), avg(CAST(f.embedding[10] AS DOUBLE)), avg(CAST(f.embedding[11] AS DOUBLE)), avg(CAST(f.embedding[12] AS DOUBLE)), avg(CAST(f.embedding[13] AS DOUBLE)), avg(CAST(f.embedding[14] AS DOUBLE)), avg(CAST(f.embedding[15] AS DOUBLE)), avg(CAST(f.embedding[16] AS DOUBLE))] AS image_vec
FROM segments s
JOIN valid_frames f ON f.media_id = s.media_id AND f.pts_ms >= s.start_ms AND f.pts_ms < s.end_ms
GROUP BY s.media_id, s.start_ms, s.end_ms
