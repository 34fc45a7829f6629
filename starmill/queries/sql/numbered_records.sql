-- uses: scan_csv_records
SELECT row_number() OVER () AS record, * FROM scan_csv_records
