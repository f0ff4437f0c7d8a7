-- The main tenant's persons with role text and company name, text right-trimmed.
SELECT p.person_id,
       rtrim(p.first_name, ' ') AS first_name,
       rtrim(p.last_name, ' ') AS last_name,
       rtrim(p.title, ' ') AS title,
       CAST(r.role_id AS VARCHAR) AS role_id,
       rtrim(r.role_text, ' ') AS role_text,
       rtrim(c.company_name, ' ') AS company_name
FROM person p
LEFT JOIN person_role r ON p.role_id = r.role_id
LEFT JOIN company c ON p.company_id = c.company_id
WHERE p.tenant_id = 30
