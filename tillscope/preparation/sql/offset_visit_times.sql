WITH moved AS (
    SELECT *, session_start + to_minutes(duration_minutes) AS ends,
        session_start::DATE - DATE '0001-01-01' + hold_days AS hold_day
    FROM kiosk_visits
)
SELECT session_id, session_start,
    CASE WHEN year(ends) BETWEEN 1 AND 9999 THEN ends END AS session_end,
    CASE WHEN year(session_start) BETWEEN 1 AND 9999 THEN session_start::DATE END AS visit_date,
    CASE WHEN hold_day BETWEEN 0 AND DATE '9999-12-31' - DATE '0001-01-01'
        THEN visit_date + hold_days
    END AS hold_until
FROM moved
