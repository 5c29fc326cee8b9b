SELECT * FROM master_tables WHERE snapshot_date = DATE '2018-05-31'
