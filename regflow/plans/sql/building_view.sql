-- Every building with its twenty columns as stored.
SELECT building_id, estate_id, building_name, street, municipality, cadastre, building_type,
       year_built, completion_cert, extension, rehabilitated, construction, footprint, gross_area,
       floors, basement_attic, special_fire_object, ref_no, listed, rehab_year
FROM building
