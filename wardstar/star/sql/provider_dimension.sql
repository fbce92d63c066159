-- needs: admit_rows
SELECT ('0x' || left(md5(careunit), 13))::BIGINT + 1 AS provider_cd, 'admit' AS eventtype, careunit
FROM (SELECT DISTINCT coalesce(careunit, 'discharge') AS careunit FROM admit_rows)
WHERE length(careunit) <= 1000
