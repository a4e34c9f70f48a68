-- Shared fragment: frame text with surrounding Unicode white space removed, NULL as ''.
cleaned_text AS (
  SELECT media_id, frame_file,
         coalesce(regexp_replace(text,
                  '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+$',
                  '', 'g'), '') AS text
  FROM frame_text
)
