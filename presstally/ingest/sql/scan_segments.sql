SELECT * FROM lenient_records
