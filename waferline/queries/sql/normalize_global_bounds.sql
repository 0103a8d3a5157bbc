SELECT unnest(k), x, y, vmin, vmax,
    if(vmin = vmax, 0, (c - vmin) / (vmax - vmin)) AS normalized_value
FROM centered
JOIN (SELECT chip, min(c) AS vmin, max(c) AS vmax FROM centered GROUP BY chip) USING (chip)
