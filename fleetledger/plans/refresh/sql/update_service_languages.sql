-- Each service's languages after a refresh.
-- uses: language_refresh
SELECT id, r.languages, r.languages IS DISTINCT FROM s.languages
           AS changed FROM language_refresh r JOIN services s USING (id)
