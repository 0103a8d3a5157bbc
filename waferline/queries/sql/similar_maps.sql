WITH filled AS (
    SELECT map_id,
        8 * (8 * (y - ymin) // (ymax - ymin + 1)) + 8 * (x - xmin) // (xmax - xmin + 1) AS z,
        avg(least(greatest(c, -10), 10)) AS mean
    FROM stored_on_grid GROUP BY ALL
),
maps AS (SELECT map_id, chip, max(v) - min(v) AS spread FROM stored_on_grid GROUP BY ALL),
signatures AS (
    SELECT map_id, chip, spread, list(coalesce(mean, 0) ORDER BY z) AS signature
    FROM (SELECT *, unnest(range(64)) AS z FROM maps) LEFT JOIN filled USING (map_id, z)
    GROUP BY ALL
),
probes AS (
    SELECT * FROM signatures
    QUALIFY row_number() OVER (PARTITION BY chip ORDER BY spread DESC, map_id) <= 10
),
compared AS (
    SELECT p.map_id, s.map_id AS neighbour_id, list_distance(p.signature, s.signature) AS apart
    FROM probes p JOIN signatures s ON p.chip = s.chip AND p.map_id <> s.map_id
)
SELECT map_id,
    row_number() OVER (PARTITION BY map_id ORDER BY apart, neighbour_id)::INT AS neighbour_rank,
    neighbour_id, apart AS signature_distance
FROM compared QUALIFY neighbour_rank <= 5
