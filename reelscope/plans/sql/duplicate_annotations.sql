SELECT video_name, start_time, end_time, label, count(*) AS n, list(ann_id ORDER BY ann_id) AS ann_ids,
       min(submitted_at) AT TIME ZONE 'UTC' AS first_submitted,
       max(submitted_at) AT TIME ZONE 'UTC' AS last_submitted
FROM annotations
GROUP BY video_name, start_time, end_time, label
HAVING count(*) >= 2
