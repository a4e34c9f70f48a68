WITH
-- include: parsed_annotations
SELECT DISTINCT replace(o.media_id || '_' || o.start_time || '-' || o.end_time, ':', '-') AS range_key,
       v.file_name, o.start_time, o.end_time
FROM ok_annotations o JOIN videos v ON v.media_id = o.media_id
