WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS digest
    FROM pages
), ranked AS (
    SELECT *, row_number() OVER copies > 1 AS is_revisit, first(page_id) OVER copies AS response
    FROM payloads
    WINDOW copies AS (PARTITION BY digest ORDER BY page_id DESC NULLS LAST, url DESC NULLS LAST)
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (CAST('0x' || substr(digest, 1 + n // 4 * 5, 5) AS BIGINT) >> 15 - n % 4 * 5) % 32]
           FOR n IN range(32)], '') AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, response, NULL) AS refers_to
FROM ranked
