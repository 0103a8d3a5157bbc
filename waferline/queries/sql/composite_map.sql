SELECT chip, x, y, count(*) AS maps, avg(c) AS mean_centered, stddev_samp(c) AS sd_centered
FROM centered GROUP BY ALL
