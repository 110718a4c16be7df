-- Each alarm's event time modulo 1000 ms, as an instant after the epoch.
SELECT event_number, event_time, make_timestamp((event_time % 1000) * 1000) AS stamp FROM alarm_events
