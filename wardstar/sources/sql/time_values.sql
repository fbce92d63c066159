-- Every cell of every time column, nulls included, and one more null so that no column is absent.
SELECT table_name, cell.key AS column_name, cell.value AS full_date
FROM (
    SELECT 'admissions' AS table_name, MAP {
        'admittime': admittime, 'dischtime': dischtime, 'deathtime': deathtime,
        'edregtime': edregtime, 'edouttime': edouttime
    } AS cells
    FROM (FROM admissions UNION ALL BY NAME SELECT NULL AS hadm_id)
    UNION ALL
    SELECT 'transfers', MAP {'intime': intime, 'outtime': outtime}
    FROM (FROM transfers UNION ALL BY NAME SELECT NULL AS hadm_id)
    UNION ALL
    SELECT 'inputevents', MAP {'starttime': starttime, 'endtime': endtime, 'storetime': storetime}
    FROM (FROM inputevents UNION ALL BY NAME SELECT NULL AS hadm_id)
    UNION ALL
    SELECT 'omr', MAP {'chartdate': chartdate::TIMESTAMP}
    FROM (FROM omr UNION ALL BY NAME SELECT NULL AS subject_id)
    UNION ALL
    SELECT 'icustays', MAP {'intime': intime, 'outtime': outtime}
    FROM (FROM icustays UNION ALL BY NAME SELECT NULL AS hadm_id)
    UNION ALL
    SELECT 'chartevents', MAP {'charttime': charttime, 'storetime': storetime}
    FROM (FROM chartevents UNION ALL BY NAME SELECT NULL AS hadm_id)
    UNION ALL
    SELECT 'pharmacy', MAP {
        'starttime': starttime, 'stoptime': stoptime, 'entertime': entertime,
        'verifiedtime': verifiedtime, 'expirationdate': expirationdate
    }
    FROM (FROM pharmacy UNION ALL BY NAME SELECT NULL AS hadm_id)
    UNION ALL
    SELECT 'microbiologyevents', MAP {
        'chartdate': chartdate::TIMESTAMP, 'charttime': charttime,
        'storedate': storedate::TIMESTAMP, 'storetime': storetime
    }
    FROM (FROM microbiologyevents UNION ALL BY NAME SELECT NULL AS hadm_id)
), unnest(map_entries(cells)) AS entries(cell)
