-- Each service's status after a refresh.
-- uses: deployment_status_refresh
SELECT s.id, r.status, r.status IS DISTINCT FROM s.status AS changed
FROM deployment_status_refresh r JOIN services s ON s.id = r.service_id
