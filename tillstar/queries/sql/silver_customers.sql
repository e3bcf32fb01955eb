SELECT customer_id, email, city, region_id, seq_no, loaded_at, source_file, domains, full_name
FROM customer_rows
