-- One outcome per distinct listing, per unlisted file and per manifest line that is no listing.
WITH lines AS (
    SELECT drop_id, regexp_extract_all(coalesce(entry, ''), '[^\t-\r\x{85}\p{Z}]+') AS words FROM file_manifest
), listings AS (
    SELECT DISTINCT drop_id, words[1] AS digest, words[2] AS file_name FROM lines WHERE len(words) = 2
)
SELECT drop_id, file_name, sha256(file_text) AS actual_digest,
       CASE WHEN digest IS NULL THEN 'unlisted' WHEN file_text IS NULL THEN 'absent'
            WHEN digest = actual_digest THEN 'matched' ELSE 'mismatched' END AS outcome
FROM listings
FULL JOIN landed_files USING (drop_id, file_name)
UNION ALL
SELECT drop_id, NULL, NULL, 'bad' FROM lines WHERE len(words) <> 2
