-- Each desk entry once, with whether its payload is a flat JSON object of strings and nulls.
SELECT *,
       CASE WHEN json_valid(payload) THEN
           json_type(payload) = 'OBJECT'
           AND list_has_all(['VARCHAR', 'NULL'], json_type(payload, '$.*'))
       ELSE false END AS readable
FROM (SELECT DISTINCT * FROM desk_log)
