SELECT * FROM poi_history WHERE snapshot_at = (SELECT max(snapshot_at) FROM poi_history)
