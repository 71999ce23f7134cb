-- All staged status records.
SELECT * FROM staged_statuses
