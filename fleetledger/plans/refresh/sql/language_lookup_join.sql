-- Catalog services whose latest language answer is usable.
-- uses: latest_language_answers
SELECT service_id, response_id, fetched_at, languages FROM latest_language_answers WHERE languages IS NOT NULL
