SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256,
       max(doc_id) OVER copies > floor((min(doc_id) OVER () + max(doc_id) OVER ()) / 2) AS in_history
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
