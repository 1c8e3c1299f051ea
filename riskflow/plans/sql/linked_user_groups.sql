WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, device_id FROM card_transactions WHERE user_id IS NOT NULL
), least_known (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM uses
    UNION ALL
    SELECT uses.user_id, min(offers.group_id)
    FROM (
        SELECT device_id, min(group_id) AS group_id FROM least_known JOIN uses USING (user_id) GROUP BY device_id
    ) AS offers
    JOIN uses USING (device_id)
    JOIN recurring.least_known AS held ON held.user_id = uses.user_id AND offers.group_id < held.group_id
    GROUP BY uses.user_id
)
SELECT DISTINCT user_id, group_id,
       count(DISTINCT user_id) OVER (PARTITION BY group_id) AS group_users,
       count(DISTINCT device_id) OVER (PARTITION BY group_id) AS group_devices
FROM least_known JOIN uses USING (user_id)
