-- uses: landing_snapshot_list, documents=checked_files, decoded_records
SELECT * FROM decoded_records WHERE folder = (SELECT folder FROM landing_snapshot_list WHERE is_latest)
