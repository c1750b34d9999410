SELECT file_name, octet_length(content) AS size_bytes, sha256(content) AS actual_sha256,
    CASE
        WHEN content IS NULL THEN 'MISSING'
        WHEN count(m.file_name) = 0 THEN 'UNLISTED'
        WHEN count(m.sha256) = 0 THEN 'UNPINNED'
        WHEN bool_and(lower(m.sha256) = sha256(content)) THEN 'MATCH'
        ELSE 'CHANGED'
    END AS status
FROM workbook_files FULL JOIN source_manifest m USING (file_name)
GROUP BY file_name, content
