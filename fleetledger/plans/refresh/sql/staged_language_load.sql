-- The services after loading all staged language records.
SELECT s.* REPLACE (coalesce(r.languages, s.languages) AS languages), r.run_stamp
FROM services s
LEFT JOIN staged_languages r ON r.application_id = s.application AND r.service_name = s.service_name
    AND r.service_type_id = s.service_type
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY r.run_stamp DESC, r.chunk_id DESC, r.languages DESC) = 1
