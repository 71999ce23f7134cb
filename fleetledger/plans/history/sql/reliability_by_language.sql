-- Degraded observations by primary language and environment.
-- uses: degraded_shares, listed_languages
SELECT language, environment, count(*) AS services, sum(seen)::BIGINT AS observations,
       sum(bad) / sum(seen) AS degraded_share, avg(share_degraded) AS mean_service_share
FROM degraded_shares JOIN listed_languages USING (service_id)
WHERE language_rank = 1
GROUP BY language, environment
