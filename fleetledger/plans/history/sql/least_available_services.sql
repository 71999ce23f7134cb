-- The ten catalog services most often degraded in each environment.
-- uses: degraded_shares, service_catalog
SELECT environment, row_number() OVER (PARTITION BY environment ORDER BY share_degraded DESC, seen DESC,
           service_id)::INT AS place,
       service_id, application, service_name, seen AS observations, share_degraded AS degraded_share
FROM degraded_shares JOIN service_catalog USING (service_id)
WHERE seen >= 12 AND bad > 0
QUALIFY place <= 10
