-- Every customer row, cleaned.
SELECT seq, batch_date, sent_at, n.customer_id, n.name, p.province,
       coalesce(nullif(trim(n.email, (FROM white_space)), ''), 'unknown@example.com') AS email
FROM raw_customers JOIN null_missing_tokens n USING (seq) JOIN standardise_provinces p USING (seq)
