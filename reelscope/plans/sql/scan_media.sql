WITH
-- include: scanned_media
SELECT path, folder, stem, ext, size_bytes FROM scanned
