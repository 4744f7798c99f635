SELECT subject_id, hadm_id, stay_id, charttime, itemid, label AS vital_type, valuenum, valueuom
FROM chartevents JOIN d_items USING (itemid)
WHERE contains(lower(category), 'vital signs') AND contains(lower(label), 'temperature')
  AND stay_id IN (SELECT stay_id FROM icustays)
