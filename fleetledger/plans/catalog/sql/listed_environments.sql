-- Each named environment once, at its first place.
SELECT environment, min(env_pos) AS place FROM environments WHERE environment IS NOT NULL GROUP BY environment
