SELECT stay_id, itemid, charttime,
       if(unitname = '°F', (valuenum - 32) * 5 / 9, valuenum) AS clean_value,
       if(unitname = '°F', '°C', unitname) AS unit, count(*) OVER moment AS versions
FROM chartevents JOIN d_items USING (itemid)
WHERE contains(lower(category), 'vital signs') AND stay_id IN (SELECT stay_id FROM icustays)
  AND charttime IS NOT NULL AND isfinite(valuenum) AND valuenum > 0 AND valuenum < 1000
  AND coalesce(lower(trim(valueuom, ' ')) = lower(trim(unitname, ' ')), true)
WINDOW moment AS (PARTITION BY stay_id, itemid, charttime)
QUALIFY row_number() OVER (moment ORDER BY storetime DESC NULLS LAST, valuenum DESC) = 1
