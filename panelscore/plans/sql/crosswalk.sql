SELECT key_mlbam AS id, any_value(key_fangraphs) AS fid FROM id_crosswalk GROUP BY key_mlbam
