SELECT subject_id, hadm_id, stay_id, charttime
FROM chartevents JOIN d_items USING (itemid)
WHERE starts_with(lower(label), 'vent')
