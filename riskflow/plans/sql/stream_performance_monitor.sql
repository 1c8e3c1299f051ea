SELECT model_version, to_timestamp(floor(epoch_us(scored_at) / 3600000000) * 3600) AS window_start,
       count(*) AS logged_rows, count(*) - count(probability) AS unscored_rows, count(*) FILTER (alert) AS alerts,
       count(*) FILTER (alert AND is_fraud = 1) AS tp, count(*) FILTER (alert AND is_fraud = 0) AS fp,
       count(*) FILTER (NOT alert AND is_fraud = 1) AS fn, count(*) FILTER (NOT alert AND is_fraud = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT *, probability > 0.5 AS alert FROM score_log)
GROUP BY model_version, window_start
