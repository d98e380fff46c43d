-- Each envelope and key at fault, without the reason in words.
-- uses: envelope_values
SELECT table_name, id, field_name, process_at, data FROM envelope_values WHERE NOT fits
