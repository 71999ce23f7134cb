-- Types and names with at least one percent of the health log's rows.
SELECT service_type, service_name, count(*) AS estimated_rows, (SELECT count(*) FROM health_responses) AS total_rows
FROM health_responses
GROUP BY service_type, service_name
HAVING count(*) * 100 >= (SELECT count(*) FROM health_responses)
