-- Stored geocoder replies with readability and the country they name (DuckDB dialect).
-- Used as the CTE "replies".
SELECT *,
    CASE WHEN readable AND json_type(j, '$.results[0].address_components[0].long_name') = 'VARCHAR'
         THEN json_extract_string(j, '$.results[0].address_components[0].long_name') ELSE 'N/A' END AS reply_country
FROM (SELECT *, CASE WHEN readable THEN body END AS j FROM (
      SELECT *, coalesce(regexp_matches(body, '^[ \t\r\n]*\{') AND json_valid(body)
                         AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS readable
      FROM geocode_replies))
