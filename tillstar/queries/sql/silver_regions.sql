SELECT region_id, region_name FROM raw_regions
