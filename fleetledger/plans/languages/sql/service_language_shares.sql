-- Each service's languages by rank, with the running sum of their shares.
-- uses: listed_languages
SELECT service_id, language, share, language_rank,
       sum(share) OVER (PARTITION BY service_id ORDER BY language_rank) AS cumulative_share
FROM listed_languages
