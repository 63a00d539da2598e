-- Distinct name texts, upper-cased.
SELECT name, replace(upper(name), 'ẞ', 'SS') AS upper_name
FROM (SELECT first_name AS name FROM raw_patients UNION SELECT last_name FROM raw_patients)
WHERE name IS NOT NULL
