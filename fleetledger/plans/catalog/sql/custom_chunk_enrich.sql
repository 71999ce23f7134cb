-- The default chunk lookup: deployment names checked against the rules for DNS labels.
-- uses: service_catalog
SELECT service_id, application, deployment, deployment = suggested_name AS valid_name, suggested_name
FROM (
    SELECT *, service_type || '-' || service_name AS deployment,
           trim(left(regexp_replace(lower(deployment), '[^a-z0-9-]+', '-', 'g'), 63), '-') AS suggested_name
    FROM service_catalog
)
