SELECT domains, customer_id, first_name, last_name, email, seq_no
FROM customer_rows
WHERE domains IN ('postbox.example', 'mailnest.example', 'inkpost.example')
