-- uses: runs = scheduled_runs, bronze = extracted_documents, warehouse_refresh
SELECT * FROM warehouse_refresh
