SELECT a.experiment_name AS experiment_a, a.variant AS variant_a,
    b.experiment_name AS experiment_b, b.variant AS variant_b,
    count(DISTINCT a.user_id) AS users, count(DISTINCT o.user_id) AS buyers,
    buyers / users AS buyer_rate
FROM experiment_assignments a
JOIN experiment_assignments b ON b.user_id = a.user_id AND a.experiment_name < b.experiment_name
LEFT JOIN shop_orders o ON o.user_id = a.user_id
    AND o.order_timestamp >= a.assignment_date AND o.order_timestamp >= b.assignment_date
GROUP BY 1, 2, 3, 4
