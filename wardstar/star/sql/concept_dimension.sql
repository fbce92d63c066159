-- needs: concept_candidates
SELECT
    '/' || origin || '/' || branch || '/' || replace(code, ' ', '_') AS concept_path,
    code AS concept_cd, label AS name_char, origin AS sourcesystem_cd, 1 AS upload_id
FROM concept_candidates
WHERE length(code) <= 50
QUALIFY precedence = min(precedence) OVER (PARTITION BY code)
