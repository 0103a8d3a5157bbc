SELECT map_id, y - ymin AS pixel_row, x - xmin AS pixel_col, floor(255 * scaled)::INT AS grey_level,
    least(greatest(floor(255 * (c + 2) / 4), 0), 255)::INT AS fixed_level
FROM stored_on_grid
