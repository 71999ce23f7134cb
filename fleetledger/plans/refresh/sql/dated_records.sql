-- The distinct staged status records, with their time parsed; null where it is unreadable.
SELECT DISTINCT *,
       CASE WHEN regexp_full_match(date_created, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
            THEN try_cast(date_created AS TIMESTAMP) END AS created_at
FROM staged_statuses
