-- Shared fragment: video files exactly one folder below uploads/.
scanned AS (
  SELECT path, split_part(path, '/', 2) AS folder,
         regexp_replace(split_part(path, '/', 3), '\.[^.]*$', '') AS stem,
         lower(regexp_extract(path, '\.([^./]*)$', 1)) AS ext, size_bytes
  FROM media_files
  WHERE regexp_full_match(path, 'uploads/[^/]+/[^/.][^/]*')
    AND regexp_full_match(lower(path), '.*\.(webm|mp4|mkv)')
)
