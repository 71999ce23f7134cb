-- Language URLs on the example host.
-- uses: service_catalog
SELECT service_id,
       'https://code.example.com/api/v4/projects/'
           || concat_ws('%2F', 'fleet', application, service_type, service_name) || '/languages' AS url
FROM service_catalog
