-- The services once both streams have caught up.
-- uses: stream_language_refresh, stream_status_refresh
SELECT service_id, languages, status,
       history_rows FROM stream_language_refresh JOIN stream_status_refresh USING (service_id)
