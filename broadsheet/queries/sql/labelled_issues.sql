SELECT * FROM {{filter_year}} JOIN {{label_catalog}} USING (series)
