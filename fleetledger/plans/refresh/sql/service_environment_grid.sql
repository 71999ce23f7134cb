-- Each catalog service in each environment.
-- uses: service_catalog, listed_environments
SELECT service_id, service_type, service_name, environment FROM service_catalog, listed_environments
