SELECT unnest(k), x, y, if(hi = lo, 0, (v - lo) / (hi - lo)) AS normalized_value FROM centered
