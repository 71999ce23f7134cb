-- The environments as listed.
SELECT environment FROM environments
