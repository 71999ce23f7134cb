-- Each application's language mix against that of all applications.
-- uses: listed_languages
WITH used AS (
    SELECT l.*, a.application,
           count(DISTINCT service_id) OVER (PARTITION BY application_id) AS size,
           sum(share) OVER (PARTITION BY language) / count(DISTINCT service_id) OVER () AS overall
    FROM listed_languages l JOIN applications a ON a.id = l.application_id
)
SELECT application_id, language, application, count(*) AS services, sum(share) / min(size) AS mix_share,
       mix_share / nullif(min(overall), 0) AS leaning
FROM used
GROUP BY application_id, language, application
