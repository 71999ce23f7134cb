-- Each service's latest usable breakdown once all answers have arrived.
-- uses: service_catalog, language_answers
SELECT s.id AS service_id, coalesce(a.languages, s.languages) AS languages, a.fetched_at
FROM services s
LEFT JOIN (
    SELECT * FROM service_catalog JOIN language_answers USING (application, service_type, service_name)
    WHERE languages IS NOT NULL
) a ON a.service_id = s.id
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY a.fetched_at DESC, a.response_id DESC) = 1
