-- People whose last name contains "berg" and role text contains "leder", as exported text.
WITH p AS (
  SELECT p.person_id, rtrim(p.first_name, ' ') AS first_name, rtrim(p.last_name, ' ') AS last_name,
         rtrim(p.title, ' ') AS title, CAST(r.role_id AS VARCHAR) AS role_id, rtrim(r.role_text, ' ') AS role_text,
         rtrim(c.company_name, ' ') AS company_name
  FROM person p LEFT JOIN person_role r ON p.role_id = r.role_id LEFT JOIN company c ON p.company_id = c.company_id
  WHERE p.tenant_id = 30
)
SELECT CAST(person_id AS VARCHAR) AS person_id, coalesce(regexp_replace(first_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS first_name,
       coalesce(regexp_replace(last_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS last_name, coalesce(regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS title,
       coalesce(regexp_replace(role_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS role_id, coalesce(regexp_replace(role_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS role_text,
       coalesce(regexp_replace(company_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS company_name
FROM p
WHERE lower(rtrim(last_name, ' ')) LIKE '%berg%' AND lower(rtrim(role_text, ' ')) LIKE '%leder%'
