-- Each catalog service with the latest response for its repository, if there is one.
-- uses: service_catalog, language_answers
SELECT c.*, a.response_id, a.status_code, a.fetched_at, a.languages
FROM service_catalog c LEFT JOIN language_answers a USING (application, service_type, service_name)
QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY fetched_at DESC, response_id DESC) = 1
