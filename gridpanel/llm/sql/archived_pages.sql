SELECT page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                1 + (('0x' || substr(sha1(payload), 1 + 10 * (digit // 8), 10))::BIGINT
                    >> (35 - 5 * (digit % 8))) % 32
            ]
            FOR digit IN range(32)
        ],
        ''
    ) AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
