-- The envelopes without a fault, each with a map of its values as text.
-- uses: envelope_values
SELECT table_name, id, process_at, map_from_entries(list((field_name, value))) AS v
FROM envelope_values
GROUP BY table_name, id, process_at
HAVING bool_and(fits)
