-- Assets holding two or more distinct right-trimmed values for one field.
SELECT asset_id, field_id, count(*) AS n_rows,
       list_sort(list(DISTINCT rtrim(value_text, ' ')) FILTER (WHERE value_text IS NOT NULL)) AS "values",
       max(rtrim(value_text, ' ')) AS kept
FROM field_value
GROUP BY asset_id, field_id
HAVING count(DISTINCT rtrim(value_text, ' ')) >= 2
