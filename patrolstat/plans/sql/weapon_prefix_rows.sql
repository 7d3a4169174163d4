-- Rows whose weapon code, as text, starts with 1.
SELECT dr_no, source_file, status, weapon_used_cd FROM incidents WHERE coalesce(starts_with(CAST(weapon_used_cd AS VARCHAR), '1'), false)
