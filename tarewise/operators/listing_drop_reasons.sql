SELECT a.assignment_id, a.company_id,
  CASE
    WHEN coalesce(a.deleted, true) THEN 'deleted'
    WHEN NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.company_id = a.company_id AND v.vehicle_id = a.vehicle_id)
      THEN 'no_vehicle'
    WHEN NOT EXISTS (SELECT 1 FROM cards c WHERE c.company_id = a.company_id AND c.branch_id = a.branch_id
                     AND c.card_id = a.card_id AND c.deleted = false) THEN 'no_card'
    WHEN NOT EXISTS (SELECT 1 FROM settings s WHERE s.company_id = a.company_id AND s.group_id = 1
                     AND s.item_id = a.status AND s.item_id > 0) THEN 'no_label'
    WHEN NOT EXISTS (SELECT 1 FROM branches b WHERE b.company_id = a.company_id AND b.branch_id = a.branch_id)
      THEN 'no_branch'
    WHEN NOT EXISTS (SELECT 1 FROM companies cc WHERE cc.company_id = a.created_company_id) THEN 'no_creator_company'
    WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.company_id = a.company_id AND u.user_id = a.created_user_id)
      THEN 'no_creator_user'
  END AS reason
FROM assignments a
