-- The records of a status refresh at the last logged run.
-- uses: service_catalog, current_statuses
SELECT record_id AS id, application_id, service_id, service_name, service_type, service_type_id, status,
       replace(strftime(observed_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS date_created
FROM service_catalog JOIN current_statuses USING (service_id)
