-- Distinct trimmed labels, case ignored, shown by their greatest spelling; empty labels dropped.
SELECT max(trim(label, ' ')) AS label
FROM asset_field
WHERE trim(label, ' ') <> ''
GROUP BY lower(trim(label, ' '))
