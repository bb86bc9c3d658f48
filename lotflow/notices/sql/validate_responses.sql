-- Each download's reason for rejection, or its file name.
SELECT DISTINCT url,
       CASE WHEN status_code IS NULL THEN 'ConnectionError'
            WHEN status_code >= 400 THEN 'HTTPError'
            WHEN NOT contains(coalesce(content_type, ''), 'application/pdf') THEN 'NotPdf'
            WHEN content_disposition <> '' AND content_disposition NOT LIKE '%filename=_%'
                THEN 'NoFilename'
       END AS reject_reason,
       CASE WHEN reject_reason IS NOT NULL THEN NULL
            WHEN content_disposition <> ''
                THEN substr(content_disposition, strpos(content_disposition, 'filename=') + 9)
            ELSE string_split(url, '/')[-1]
       END AS filename
FROM responses
