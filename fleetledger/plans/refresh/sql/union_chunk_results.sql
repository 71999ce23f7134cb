-- The chunks together are the catalog.
-- uses: service_catalog, catalog_chunk_split
SELECT c.*, row_pos, chunk_id FROM service_catalog c JOIN catalog_chunk_split USING (service_id)
