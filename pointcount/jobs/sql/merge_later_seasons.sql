WITH incoming AS {{build_clean_table}}
SELECT * FROM incoming
UNION ALL BY NAME
SELECT * FROM observation_archive ANTI JOIN incoming USING (location_type, plot_name, year, visit)
