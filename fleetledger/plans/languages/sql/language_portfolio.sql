-- Use of each language across the fleet.
-- uses: listed_languages
SELECT language, count(*) AS services, count(DISTINCT application_id) AS applications,
       count(*) FILTER (language_rank = 1) AS primary_services, avg(share) AS mean_share, median(share) AS median_share,
       sum(share) / (SELECT count(DISTINCT service_id) FROM listed_languages) AS fleet_share
FROM listed_languages
GROUP BY language
