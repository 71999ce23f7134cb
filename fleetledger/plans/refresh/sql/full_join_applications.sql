-- Services and applications, matched or not.
SELECT s.id AS service_id, s.service_name, coalesce(s.application, a.id) AS application_id, a.application
FROM services s FULL JOIN applications a ON a.id = s.application
