WITH overall AS (SELECT avg((benefit_per_order < 0)::INT) AS overall_rate FROM order_lines)
SELECT
    product_name,
    count(*) AS lines,
    sum(loss)::BIGINT AS losses,
    avg(loss) AS loss_rate,
    overall_rate,
    sqrt(overall_rate * (1 - overall_rate) / count(*)) AS chance_sd
FROM {filled_lines}, overall
GROUP BY product_name, overall_rate
HAVING count(*) >= 200
