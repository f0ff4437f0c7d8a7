-- The main tenant's estates with the place name of their postcode (trailing spaces ignored).
SELECT e.estate_id, e.estate_name, e.internal_no, e.postcode, p.place_name
FROM estate e
LEFT JOIN postal_area p ON rtrim(e.postcode, ' ') = rtrim(p.postcode, ' ')
WHERE e.tenant_id = 30
