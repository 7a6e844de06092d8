WITH RECURSIVE involved AS (
    SELECT session_id, user_id
    FROM (SELECT session_id, user_id FROM shop_sessions UNION SELECT session_id, user_id FROM shop_events)
    WHERE user_id IN (SELECT user_id FROM shop_users)
        AND session_id IN (SELECT session_id FROM shop_sessions)
), links AS (
    SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM involved x JOIN involved y USING (session_id)
), reach(user_id, origin) AS (
    -- Only a user without a lower neighbour can be the lowest of a group.
    SELECT user_id, user_id FROM shop_users WHERE user_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reach JOIN links ON a = user_id WHERE origin < b
), members AS (
    SELECT user_id, min(origin) AS group_id FROM reach GROUP BY ALL
), mixed AS (
    SELECT group_id
    FROM members JOIN experiment_assignments USING (user_id)
    WHERE variant IN ('control', 'treatment')
    GROUP BY group_id, experiment_name
    HAVING count(DISTINCT variant) = 2
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
    group_id IN (SELECT group_id FROM mixed) AS mixed_arms
FROM members
