SELECT request_id, status,
       CASE WHEN status = 202 THEN 'SUCCESS' WHEN status = 200 THEN 'DUPLICATE'
            WHEN error = 'unregistered event_type' THEN 'UNREGISTERED_TYPE'
            WHEN status = 422 THEN 'INVALID_PAYLOAD' END AS result_code,
       error
FROM {{judged_requests}}
