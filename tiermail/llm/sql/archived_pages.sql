WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * place + 1, 5))::INTEGER + 1]
        FOR place IN range(32)
    ], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to,
    nullif(coalesce(url, 'about:blank'), '') AS url
FROM payloads
