-- Each service's stored languages.
-- uses: breakdown_shares
SELECT id AS service_id, application AS application_id, language, share, language_rank
FROM services JOIN breakdown_shares ON text = languages
