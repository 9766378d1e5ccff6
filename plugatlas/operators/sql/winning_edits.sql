-- Each edited site's last edit.
SELECT * FROM poi_updates QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, update_id DESC) = 1
