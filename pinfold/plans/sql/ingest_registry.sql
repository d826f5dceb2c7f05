WITH newest AS (
    SELECT queried, reply_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM registry_replies
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY queried)
), parsed AS (
    SELECT *,
        CASE WHEN json_type(body, '$.results[0].PackageBase') = 'VARCHAR'
            THEN nullif(json_extract_string(body, '$.results[0].PackageBase'), '') END AS pkgbase
    FROM newest
)
SELECT queried, pkgbase,
    CASE WHEN body IS NULL THEN 'malformed' WHEN pkgbase IS NULL THEN 'not_found' ELSE 'ok' END AS status,
    reply_id
FROM parsed
