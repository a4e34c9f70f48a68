WITH
-- include: scanned_media
SELECT 'no_file' AS side, v.media_id AS item FROM videos v
WHERE v.file_name NOT IN (SELECT split_part(path, '/', 3) FROM scanned)
UNION ALL
SELECT 'no_video', s.path FROM scanned s WHERE s.stem NOT IN (SELECT media_id FROM videos)
