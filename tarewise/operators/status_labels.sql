SELECT company_id, item_id AS status, label FROM settings WHERE group_id = 1 AND item_id > 0
