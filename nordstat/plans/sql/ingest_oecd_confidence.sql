-- Norwegian OECD confidence: series NOR/CSCICP03 of the first data set, 2014-01 to 2025-12.
WITH p AS (
    SELECT payload_id, batch_id, json_extract(body, '$.data') AS data FROM stat_payloads
    WHERE provider = 'oecd' AND dataset = 'MEI' AND status = 200 AND coalesce(json_valid(body), false)
), ok AS (
    SELECT * FROM p
    WHERE json_type(data, '$.structures') = 'ARRAY' AND json_type(data, '$.dataSets') = 'ARRAY'
      AND json_array_length(data, '$.structures') > 0 AND json_array_length(data, '$.dataSets') > 0
), series AS (
    SELECT payload_id, batch_id, data, k AS series_key,
           json_extract(data, '$.dataSets[0].series."' || k || '".observations') AS obs
    FROM ok, unnest(json_keys(data, '$.dataSets[0].series')) AS t(k)
), kept AS (
    SELECT * FROM series
    WHERE json_extract_string(data, '$.structures[0].dimensions.series[0].values['
                              || split_part(series_key, ':', 1) || '].id') = 'NOR'
      AND json_extract_string(data, '$.structures[0].dimensions.series[1].values['
                              || split_part(series_key, ':', 2) || '].id') = 'CSCICP03'
), o AS (
    SELECT payload_id, batch_id,
           json_extract_string(data, '$.structures[0].dimensions.observation[0].values[' || ok2 || '].id') AS period,
           TRY_CAST(json_extract_string(obs, '$."' || ok2 || '"[0]') AS DOUBLE) AS confidence_value
    FROM kept, unnest(json_keys(obs)) AS t(ok2)
)
SELECT payload_id, batch_id, 'NO' AS country_code, period, confidence_value,
       (SELECT max(requested_at) FROM stat_payloads) AS ingested_at
FROM o
WHERE period IS NOT NULL AND confidence_value IS NOT NULL AND period BETWEEN '2014-01' AND '2025-12'
