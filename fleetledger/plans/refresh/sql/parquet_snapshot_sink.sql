-- A snapshot returns the rows that it was given.
-- uses: language_records
SELECT * FROM language_records
