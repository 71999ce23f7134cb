-- Services, languages and stored production health per application.
-- uses: service_catalog, listed_languages, status_entries
WITH production AS (
    SELECT application AS application_id,
           health FROM services JOIN status_entries USING (status) WHERE environment = 'prod'
)
SELECT a.id AS application_id, a.application,
       (SELECT count(*) FROM services s WHERE s.application = a.id) AS services,
       (SELECT count(*) FROM service_catalog c WHERE c.application_id = a.id) AS catalog_services,
       (SELECT count(DISTINCT language) FROM listed_languages l WHERE l.application_id = a.id) AS languages,
       (SELECT language FROM listed_languages l WHERE l.application_id = a.id AND language_rank = 1
        GROUP BY language ORDER BY count(*) DESC, language LIMIT 1) AS main_language,
       (SELECT count(*) FROM production p WHERE p.application_id = a.id AND health = 'healthy') AS prod_healthy,
       (SELECT count(*) FROM production p WHERE p.application_id = a.id AND health = 'degraded') AS prod_degraded
FROM applications a
