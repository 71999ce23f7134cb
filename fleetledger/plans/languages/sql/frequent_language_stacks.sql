-- Sets of two to five languages that at least one percent of services, and three, list together.
-- uses: listed_languages
WITH RECURSIVE common AS (
    SELECT service_id, language, (SELECT count(DISTINCT service_id) FROM listed_languages) AS fleet,
           count(*) OVER (PARTITION BY language) AS listing
    FROM listed_languages
    QUALIFY listing >= 3 AND listing * 100 >= (SELECT count(DISTINCT service_id) FROM listed_languages)
), subsets(service_id, languages, by_chance, fleet) AS (
    SELECT service_id, [language], listing / fleet, fleet FROM common
    UNION ALL
    SELECT s.service_id, list_append(s.languages, c.language), s.by_chance * c.listing / c.fleet, c.fleet
    FROM subsets s JOIN common c ON c.service_id = s.service_id AND c.language > s.languages[-1]
    WHERE len(s.languages) < 5
)
SELECT languages, len(languages)::INT AS set_size, count(*) AS services, count(*) / fleet AS support,
       support / min(by_chance) AS lift
FROM subsets
WHERE len(languages) > 1
GROUP BY languages, fleet
HAVING count(*) >= 3 AND count(*) * 100 >= fleet
