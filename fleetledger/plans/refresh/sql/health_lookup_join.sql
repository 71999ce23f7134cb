-- The response that decides each cell.
-- uses: answered_grid
SELECT service_id, environment, response_id, health FROM answered_grid
