-- Health URLs on the example host.
-- uses: service_environment_grid
SELECT service_id, environment,
       'https://deploy.example.com/api/v1/applications/'
           || concat_ws('-', service_type, service_name, environment, 'drc') AS url
FROM service_environment_grid
