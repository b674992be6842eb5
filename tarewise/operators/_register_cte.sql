-- Every row any listing can show, with its audit names and times (offset -300 minutes).
reg AS (
  SELECT a.company_id, a.branch_id, a.assignment_id, a.job_id, a.status, a.vehicle_id, v.truck_plate,
         v.trailer_plate, a.card_id, c.card_code, c.card_description, c.card_status, s.label AS status_label,
         cc.company_name AS created_company, cu.login AS created_user,
         strftime(a.created_at, '%Y-%m-%d') || ' ' || strftime(a.created_at + INTERVAL (-300) MINUTE, '%H:%M:%S')
           AS created_date,
         coalesce(uc.company_name, ' ') AS updated_company,
         coalesce(uu.login, ' ') AS updated_user,
         coalesce(strftime(a.updated_at, '%Y-%m-%d') || ' '
                  || strftime(a.updated_at + INTERVAL (-300) MINUTE, '%H:%M:%S'), ' ') AS updated_date
  FROM assignments a
  JOIN vehicles v ON v.company_id = a.company_id AND v.vehicle_id = a.vehicle_id
  JOIN cards c ON c.company_id = a.company_id AND c.branch_id = a.branch_id AND c.card_id = a.card_id
              AND c.deleted = false
  JOIN settings s ON s.company_id = a.company_id AND s.group_id = 1 AND s.item_id = a.status AND s.item_id > 0
  JOIN branches b ON b.company_id = a.company_id AND b.branch_id = a.branch_id
  JOIN companies cc ON cc.company_id = a.created_company_id
  JOIN users cu ON cu.company_id = a.company_id AND cu.user_id = a.created_user_id
  LEFT JOIN companies uc ON uc.company_id = a.updated_company_id
  LEFT JOIN users uu ON uu.company_id = a.company_id AND uu.user_id = a.updated_user_id
  WHERE a.deleted = false
),
