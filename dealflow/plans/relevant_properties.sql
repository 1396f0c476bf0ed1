-- Property definitions for stage timing and billing fields.
SELECT name, label, type, coalesce(field_type, '') AS fieldType, coalesce(group_name, '') AS groupName
FROM property_catalog
WHERE starts_with(name, 'hs_v2_')
   OR name IN ('verzekeraar', 'hoeveelheid_begeleiding', 'vgz_voldoende_begeleiding',
               'dsw_1e_sessie_is_geweest', 'broncoach_tekst')
