WITH addressed AS (
    SELECT *, [try_cast(part AS UTINYINT) FOR part IN string_split(client_ip, '.')] AS octets FROM access_logs
)
SELECT log_id,
       coalesce(len(octets) = 4 AND array_to_string(octets, '.') = client_ip
                AND (octets[1] IN (10, 127) OR octets[1] = 172 AND octets[2] BETWEEN 16 AND 31
                     OR octets[1] = 192 AND octets[2] = 168), false) AS ip_allowed,
       CASE WHEN NOT ip_allowed THEN '403' WHEN status_code = 429 THEN '429' WHEN bytes_in > 10485760 THEN '413'
            WHEN NOT auth_ok THEN '401' ELSE 'pass' END AS verdict,
       CASE WHEN verdict = 'pass' THEN status_code NOT IN (401, 403, 413)
            ELSE verdict = status_code::VARCHAR END AS agrees
FROM addressed
