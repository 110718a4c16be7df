-- CRITICAL alarms: cleared by the resource's next alarm within 3 s, or timed out.
WITH ordered AS (
    SELECT *, lead(event_time) OVER w AS next_time, lead(severity) OVER w AS next_severity,
           lead(event_number) OVER w AS next_number
    FROM alarm_events WINDOW w AS (PARTITION BY resource_id ORDER BY event_time, event_number)
), judged AS (
    SELECT event_number, resource_id, event_time,
           CASE WHEN next_time IS NULL OR next_time - event_time >= 3000 THEN 'timeout'
                WHEN next_severity = 'CLEAR' THEN 'match' END AS status,
           next_number
    FROM ordered WHERE severity = 'CRITICAL'
)
SELECT event_number, resource_id, event_time, status,
       CASE WHEN status = 'match' THEN next_number END AS clear_event_number
FROM judged WHERE status IS NOT NULL
