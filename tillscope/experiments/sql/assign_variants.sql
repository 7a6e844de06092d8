SELECT user_id, 'compliance_ui_test' AS experiment_name,
    if(md5(experiment_name || ':' || user_id)[1] <= '7', 'control', 'treatment') AS variant,
    DATE '2025-02-01' AS assignment_date
FROM shop_users
