-- Every pair of one application's services whose names are equal, or equal once one character is left out.
WITH named AS (
    SELECT id, application, service_name, lower(trim(service_name, ' ')) AS name,
           [left(name, i) || substr(name, i + 2) FOR i IN range(length(name))] AS shortened
    FROM services
    WHERE application IS NOT NULL AND name <> ''
)
SELECT a.id AS service_a, b.id AS service_b, a.application AS application_id,
       a.service_name AS name_a, b.service_name AS name_b, (a.name <> b.name)::INT AS distance
FROM named a
JOIN named b ON a.application = b.application AND a.id < b.id
WHERE list_contains(a.shortened, b.name) OR list_contains(b.shortened, a.name)
   OR list_bool_or([a.shortened[i] = b.shortened[i] FOR i IN range(1, length(a.name) + 1)])
