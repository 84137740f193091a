SELECT request_id, received_at, reason FROM (
  SELECT request_id, received_at,
         CASE WHEN NOT json_valid(body) THEN 'invalid_json'
              WHEN json_type(body, '$.instances') IS DISTINCT FROM 'ARRAY' THEN 'no_instances'
              WHEN json_array_length(body, '$.instances') = 0 THEN 'empty_instances' END AS reason
  FROM tip_score_requests
) WHERE reason IS NOT NULL
