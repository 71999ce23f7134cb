-- The first page of the catalog in name order.
-- uses: sort_by_application_name
SELECT * FROM sort_by_application_name WHERE row_pos < 100
