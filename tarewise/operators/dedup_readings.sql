SELECT DISTINCT reading_id, ts, company_id, branch_id, scale_id, weight, read_flag FROM readings
