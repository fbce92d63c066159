-- Transfusion facts before any check. A measure too large for its column is null and flagged.
-- needs: transfusions, admit_rows, provider_dimension, date_dimension
SELECT
    hadm_id AS encounter_num, subject_id AS patient_num, itemid::VARCHAR AS concept_cd,
    (SELECT provider_cd FROM provider_dimension WHERE careunit = t.careunit) AS provider_id,
    (SELECT date_id FROM date_dimension WHERE full_date = starttime) AS start_date,
    (SELECT date_id FROM date_dimension WHERE full_date = endtime) AS end_date,
    careunit, starttime AS start_time, endtime AS end_time, 'N' AS valtype_cd,
    ordercategoryname AS tval_char, isopenbag::VARCHAR AS valueflag_cd,
    measures[1] AS quantity_num, measures[2] AS rate_nval_num, measures[3] AS amount_nval_num,
    measures[4] AS originalamount_nval_num, measures[5] AS originalrate_nval_num,
    measures[6] AS patientweight_nval_num,
    list_count(measures) < list_count(hundredths) AS oversized
FROM (
    SELECT
        *,
        [
            round_even(x * 100, 0)
            FOR x IN [totalamount, rate, amount, originalamount, originalrate, patientweight]
        ] AS hundredths,
        [
            (if(abs(x) < 1e15, x, NULL)::BIGINT::DECIMAL(15, 0) * 0.01)::DECIMAL(18, 5)
            FOR x IN hundredths
        ] AS measures
    FROM transfusions JOIN admit_rows USING (subject_id, hadm_id)
    WHERE careunit IS NOT NULL AND starttime IS NOT NULL AND endtime IS NOT NULL
) AS t
