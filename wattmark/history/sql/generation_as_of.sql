-- The generation that was current at the start of 2024-07-05.
SELECT DISTINCT ON (zone_id, local_date, technology) * FROM generation_history
WHERE NOT contains(lower(technology), 'total')
  AND extracted_at <= TIMESTAMPTZ '2024-07-05 00:00:00+00'
ORDER BY extracted_at DESC, reading_id DESC
