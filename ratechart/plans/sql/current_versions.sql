-- The open-ended versions of units.
SELECT * FROM ${hierarchy_rows}
WHERE org_kind = 'CLINICAL COMMISSIONING GROUP' AND effective_to IS NULL
