SELECT
    count(*) AS products,
    min(loss_rate) AS min_rate,
    max(loss_rate) AS max_rate,
    stddev_samp(loss_rate) AS sd_rate,
    avg(chance_sd) AS chance_sd
FROM {product_loss_rates}
