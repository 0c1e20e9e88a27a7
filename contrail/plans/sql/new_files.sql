-- Landed flight files not completed in the ledger.
SELECT DISTINCT file_name FROM flight_rows
WHERE file_name NOT IN (SELECT file_name FROM load_runs WHERE source = 'flights' AND status = 'completed')
