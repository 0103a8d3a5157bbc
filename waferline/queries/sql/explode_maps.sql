SELECT map_id, wafer_nr, chip, x, y, v AS rh_measurement FROM stored_entries
