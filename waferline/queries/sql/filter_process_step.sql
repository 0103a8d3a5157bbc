SELECT * FROM measurements WHERE process = 'Prober' AND series_suffix = 'L3'
