SELECT zone_id, feed, month_label, arg_max(doc_id, (landed_at, doc_id)) AS doc_id,
       arg_max(md5(coalesce(envelope, '')), (landed_at, doc_id)) AS envelope_md5,
       count(DISTINCT doc_id) AS version_count
FROM raw_documents GROUP BY zone_id, feed, month_label
