-- The dated observations of every readable response.
WITH listed AS (
    SELECT series_id, series_name,
           unnest(json_extract(if(json_valid(body), body, NULL), '$.observations[*]')) AS item
    FROM series_responses
), texts AS (
    SELECT *, trim(item ->> '$.date', ' ') AS day, trim(item ->> '$.value', ' ') AS number
    FROM listed
)
SELECT try_cast(day AS date) AS date,
       CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(number AS double)) THEN number::double END AS value,
       series_id, coalesce(series_name, series_id) AS series_name
FROM texts
WHERE regexp_full_match(day, '\d\d\d\d-\d\d-\d\d') AND try_cast(day AS date) >= '2020-01-01'
